"""Tests for the prefix BPE encoder, using tiktoken as the reference implementation."""

import hashlib
import os
import struct
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.llm import bpe
from postlens.llm.jobs import token_round_trip
from postlens.llm.prefix_bpe import SPLIT_PATTERN, PrefixEncoder
from tests.llm.support import documents, random_text
from tests.support.rows import create_df, sort_rows, read_rows, collect_sorted_rows

SENTENCE = "We'll   tokenize 2024's naïve text…\n\n\tdon't stop 😀 it's  \r\n fine. "
# The two libraries use different Unicode versions and disagree on recently added letters.
ASSIGNED_CHARACTERS = st.characters(exclude_categories=["Cn", "Cs"])


def first_row_token_ids(encoded):
    return np.frombuffer(encoded[0].as_py(), np.int32).tolist()


def yardstick(ranks):
    encoding = tiktoken.Encoding(
        "yardstick", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def ranks(spark):
    return bpe.read_ranks(spark)


@pytest.fixture(scope="module", params=["byte_bpe_50k", "byte_bpe_multi_50k"])
def encoders(spark, request):
    ranks = bpe.read_ranks(
        spark, f"{os.environ['TOKENIZER_DIR']}/{request.param}.tiktoken"
    )
    encoder = PrefixEncoder(ranks)
    return lambda text: first_row_token_ids(
        encoder.encode(pa.array([text]))
    ), yardstick(ranks)


@settings(deadline=None, max_examples=300)
@given(st.text(ASSIGNED_CHARACTERS) | st.text("aabe =-.0'sé\n\x1c\xa0", max_size=200))
def test_encoding_matches_tiktoken(encoders, text):
    encode, reference_encode = encoders
    assert encode(text) == reference_encode(text)


def test_equal_rank_merges_match_tiktoken(encoders):
    encode, reference_encode = encoders
    runs = [
        unit * n
        for unit in ("a", "=", "-", "0", " ", "ab", "ha", "é")
        for n in range(1, 80)
    ]
    assert [encode(run) for run in runs] == [reference_encode(run) for run in runs]


def test_prefix_table_is_reusable_after_append_or_edit(ranks):
    encoder, table = PrefixEncoder(ranks), []
    for prefix_len, data in [
        (0, b"token"),
        (5, b"tokenizat"),
        (9, b"tokenizations"),
        (3, b"tokyo"),
    ]:
        del table[prefix_len:]
        encoder.extend(table, data)
        encoded = encoder.read_ids(np.array(table), np.array([0, len(table)]))
        assert first_row_token_ids(encoded) == yardstick(ranks)(data.decode())


def test_edge_case_rows_round_trip(spark, ranks):
    long_word = random_text(1, 8_000).replace(" ", "")
    rows = [
        (1, None),
        (2, ""),
        (None, SENTENCE),
        (3, "<|endoftext|>"),
        (4, "x"),
        (4, "x"),
    ]
    rows += [(5, random_text(2, 150_000)), (6, long_word)]
    encoded = bpe.encode(documents(spark, rows), ranks)
    reference_encode = yardstick(ranks)
    assert collect_sorted_rows(encoded) == sort_rows(
        (id, reference_encode(text or "")) for id, text in rows
    )
    decoded = collect_sorted_rows(bpe.decode(encoded, ranks))
    assert decoded == sort_rows((id, (text or "").encode()) for id, text in rows)
    assert bpe.round_trip(documents(spark, []), ranks).isEmpty()


def test_splitting_text_into_segments_preserves_encoding(spark, ranks):
    rng = Random(2)
    reference_encode = yardstick(ranks)
    texts = [
        "".join(rng.choices("aes'll  é1.[@\n\t\xa0", k=n % 30)) for n in range(5_000)
    ]
    actual = collect_sorted_rows(bpe.encode(documents(spark, enumerate(texts)), ranks))
    assert actual == list(enumerate(map(reference_encode, texts)))


def test_unknown_ids_decode_to_null(spark, ranks):
    rows = [(1, None), (2, [64, 10**6]), (3, [None]), (4, [64])]
    decoded = bpe.decode(create_df(spark, "doc_id BIGINT, ids ARRAY<INT>", rows), ranks)
    assert collect_sorted_rows(decoded) == [(1, b""), (2, None), (3, None), (4, b"a")]


def test_apply_edits_matches_full_reencoding(spark, ranks):
    rng = Random(1)
    reference_encode = yardstick(ranks)
    text = 2 * SENTENCE
    edits = [(None, None, "appended"), (0, None, None), (0, 0, " ")]
    for start in range(len(text)):
        edits.append(
            (start, start + rng.randrange(4), rng.choice(["", " ", "'s", "é\n"]))
        )
    rows = [(n, reference_encode(text), *edit) for n, edit in enumerate(edits)]
    schema = "doc_id BIGINT, ids ARRAY<INT>, start INT, end INT, replacement STRING"
    assert collect_sorted_rows(
        bpe.apply_edits(create_df(spark, schema, rows).coalesce(1), ranks)
    ) == [
        (
            n,
            reference_encode(
                text[:start] + (replacement or "") + ("" if end is None else text[end:])
            ),
        )
        for n, (start, end, replacement) in enumerate(edits)
    ]


def test_sample_document_checksums_match_reference(spark, sample_dir, ranks):
    reference_encode, expected = yardstick(ranks), []
    for row in read_rows(sample_dir, "documents"):
        ids = reference_encode(row["text"])
        packed = (struct.pack(f"<{len(ids)}I", *ids), row["text"].encode())
        expected.append(
            (row["doc_id"], len(ids), *(hashlib.sha256(p).hexdigest() for p in packed))
        )
    assert collect_sorted_rows(token_round_trip(spark, sample_dir)) == sorted(expected)
