import hashlib
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from postlens.llm.exact_dedup import split_into_chunks, exact_duplicates
from tests.llm.support import documents, random_text
from tests.support.rows import collect_sorted_rows


def reference_exact_dedup(texts: dict):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[b"".join(text.encode().split())].append(doc_id)
    for data, ids in groups.items():
        canonical_id = min(ids, key=lambda doc_id: (-len(texts[doc_id]), doc_id))
        checksum = hashlib.sha256(data).hexdigest()
        yield from (
            (doc_id, canonical_id, len(ids), doc_id == canonical_id, checksum)
            for doc_id in ids
        )


@given(st.binary(max_size=600) | st.just(bytes(600)))
def test_chunks_have_bounded_size_and_concatenate_to_input(data):
    chunks = list(split_into_chunks(data, 16))
    assert b"".join(chunks) == data
    assert all(4 < len(chunk) <= 64 for chunk in chunks[:-1])


def test_insertion_changes_only_nearby_chunks():
    data = random_text(1, 5_000).encode()
    before, after = (
        set(split_into_chunks(d, 128)) for d in (data, data[:999] + b"new" + data[999:])
    )
    assert len(before) > 100
    assert len(after - before) <= 3


@pytest.mark.parametrize("digest_bits", [63, 2])
def test_duplicate_groups_are_exact_despite_hash_collisions(spark, plan, digest_bits):
    first = random_text(1, 40)
    second = random_text(2, 40)
    duplicates = [first.replace(" ", " \t\n\v\f\r"[n % 6] * (n % 4)) for n in range(80)]
    near_duplicates = [
        first + second,
        second + first,
        first + first,
        first.upper(),
        first + "\xa0",
    ]
    texts = dict(
        enumerate([*duplicates, *near_duplicates, *"abcdefgh", "é a", "é  a", "éa"])
    )
    actual = exact_duplicates(documents(spark, texts.items()), 32, digest_bits)
    assert collect_sorted_rows(actual) == sorted(reference_exact_dedup(texts))


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 200_000)
    texts = {
        -1: "",
        2: "",
        3: " \n",
        4: long_text,
        5: long_text + " ",
        6: long_text + "!",
        2**62: "b",
    }
    rows = [*{**texts, 2: None}.items(), (4, long_text), (2**62, "a"), (None, "b")]
    actual = exact_duplicates(documents(spark, rows))
    assert collect_sorted_rows(actual) == sorted(reference_exact_dedup(texts))
    assert exact_duplicates(documents(spark, [])).isEmpty()
