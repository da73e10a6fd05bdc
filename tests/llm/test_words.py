from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from postlens.llm import batches
from postlens.llm.corpus import deduplicate_by_id
from postlens.llm.word_counts import count_words, top_k_words
from postlens.llm.words import to_normalized_bytes, sequence_hashes, split_words
from tests.llm.support import documents, random_text
from tests.support.rows import collect_sorted_rows

texts = st.lists(
    st.text("ab\x00é \t\n\x0b\x1c\xa0", max_size=40).map(str.encode), max_size=6
)


@given(texts)
def test_splits_words_on_ascii_whitespace(texts):
    words = split_words(texts)
    assert words.values().to_pylist() == [
        word for text in texts for word in text.split()
    ]
    assert words.counts().tolist() == [len(text.split()) for text in texts]


@given(texts, st.integers(1, 3))
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, n):
    words = split_words(texts)
    hashes = sequence_hashes(words.hashes(), words.ngrams(n)[1], n).tolist()
    ngrams = [
        ngram for text in texts for ngram in zip(*(text.split()[i:] for i in range(n)))
    ]
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


@given(st.lists(st.sampled_from([b"a", b"b", b"ab"]), max_size=60), st.integers(1, 7))
def test_ngram_ids_match_iff_ngrams_are_equal(words, n):
    ngram_ids = split_words([b" ".join(words)]).sequence_numbers(n).tolist()
    ngrams = list(zip(*(words[i:] for i in range(n))))
    assert (
        len(set(zip(ngrams, ngram_ids, strict=True)))
        == len(set(ngrams))
        == len(set(ngram_ids))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = [b"a" * offset + b"b" + b"a" * (99 - offset) for offset in range(100)]
    assert len(set(split_words(variants).hashes().tolist())) == 100


def test_normalizes_case_punctuation_and_unicode_compatibility_forms():
    (text,) = to_normalized_bytes(pa.array(["“STRAẞE,” ﬁne—No.\xa0１"]))
    assert text.split() == [b"strasse", b"fine", b"no", b"1"]


@given(st.lists(st.lists(st.integers(0, 9), max_size=4), min_size=1))
def test_packed_arrays_round_trip_after_slicing(rows):
    bounds = batches.counts_to_bounds([len(row) for row in rows])
    column = batches.pack_arrays(np.array(sum(rows, []), np.uint16), bounds)
    values, bounds = batches.unpack_arrays(column[1:], np.uint16)
    assert values.tolist() == sum(rows[1:], [])
    assert batches.segment_sums(values, bounds).tolist() == [
        sum(row) for row in rows[1:]
    ]


def test_rebatch_does_not_split_groups_across_batches():
    input_batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2, 3], [3], [3, 4])
    ]
    rebatched_keys = [
        batch["key"].to_pylist()
        for batch in batches.rebatch_by_group(input_batches, ["key"])
    ]
    assert rebatched_keys == [[1, 1, 1, 2], [3, 3, 3], [4]]


def test_deduplicate_by_id_keeps_one_row_per_document(spark):
    docs_df = documents(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    )
    assert deduplicate_by_id(docs_df).columns == docs_df.columns
    assert collect_sorted_rows(deduplicate_by_id(docs_df), "doc_id", "text") == [
        (1, "b"),
        (2, None),
    ]


def test_top_k_word_counts_are_exact(spark):
    texts = [f"{random_text(n, 500)} toolongtocount" for n in range(40)] + [""]
    counts = Counter(
        word.encode() for text in texts for word in text.split() if len(word) <= 8
    )
    actual = top_k_words(
        count_words(documents(spark, enumerate(texts))), 300, max_bytes=8
    )
    expected = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:300]
    assert list(zip(*actual.to_pydict().values())) == expected
