from collections import defaultdict
from itertools import product

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from postlens.llm.alignment import GAP, MATCH, MISMATCH, align, score_upper_bound
from postlens.llm.decontamination import find_contamination, flag_contaminated
from postlens.llm.jobs import benchmark_contamination
from tests.llm.support import (
    documents,
    apply_random_edits,
    random_text,
    with_clashing_columns,
)
from tests.support.rows import create_df, read_rows, collect_sorted_rows

sequences = st.lists(st.integers(0, 3), max_size=14)


def reference_alignment_score(item, passage):
    scores = defaultdict(int)
    for (i, a), (j, b) in product(enumerate(item), enumerate(passage)):
        diagonal = scores[i - 1, j - 1] + (MATCH if a == b else MISMATCH)
        scores[i, j] = max(0, diagonal, scores[i - 1, j] + GAP, scores[i, j - 1] + GAP)
    return max(scores.values(), default=0)


def benchmark(spark, rows):
    items = create_df(spark, "number BIGINT, text STRING", list(rows))
    return (
        with_clashing_columns(items)
        .drop("item_id")
        .withColumnRenamed("number", "item_id")
    )


@given(sequences, sequences)
def test_alignment_matches_reference_smith_waterman(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


@given(sequences, sequences)
def test_alignment_score_never_exceeds_upper_bound(item, passage):
    assert score_upper_bound(
        np.array(item), np.array(passage)
    ) >= reference_alignment_score(item, passage)


def test_seeded_search_matches_brute_force_alignment(spark, plan):
    items = [random_text(n, 14 + 9 * n) for n in range(5)]
    copies = [
        apply_random_edits(item, n, n * len(item.split()) // 20)
        for item in items
        for n in range(7)
    ]
    reordered = [" ".join(sorted(item.split())) for item in items]
    prefixes = [" ".join(items[4].split()[:n]) for n in (6, 12, 13)]
    texts = [
        f"{random_text(100 + n, 30)} {c} {random_text(200 + n, 30)}"
        for n, c in enumerate(copies + prefixes)
    ]
    texts += reordered

    expected = []
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        score = reference_alignment_score(item.split(), text.split()) / MATCH
        num_words = len(item.split())
        if score >= min(max(num_words / 2, 8), 13):
            expected.append((doc_id, item_id, score / num_words))
    actual = find_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    )
    assert collect_sorted_rows(actual, "doc_id", "item_id", "score") == expected
    assert len(expected) == len(copies) + 1


def test_detects_widely_leaked_item_and_ignores_common_phrase(spark):
    common_prefix = "which of the following is true"
    leaked_text = random_text(1, 20)
    items = [f"{common_prefix} {leaked_text}", f"{common_prefix} {random_text(2, 20)}"]
    texts = [
        f"{random_text(n, 9)} {common_prefix} {leaked_text if n % 2 else ''}"
        for n in range(10, 210)
    ]
    actual = find_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    )
    assert collect_sorted_rows(actual) == [(n, 0, 1.0, 9, 35) for n in range(1, 200, 2)]


def test_detects_heavily_edited_copy_repeated_in_many_documents(spark):
    words = random_text(1, 40).split()
    edited_copy = " ".join(
        "other" if i % 5 == 4 else word for i, word in enumerate(words)
    )
    docs = documents(
        spark, [(n, f"{random_text(n, 9)} {edited_copy}") for n in range(10, 110)]
    )
    assert (
        find_contamination(docs, benchmark(spark, [(1, " ".join(words))])).count()
        == 100
    )


def assert_matches_brute_force_alignment(spark, texts, items, leaks):
    expected = []
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        score = reference_alignment_score(item.split(), text.split()) / MATCH
        num_words = len(item.split())
        if score >= min(max(num_words / 2, 8), 13):
            expected.append((doc_id, item_id, score / num_words))
    assert len(expected) == leaks
    actual = find_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    )
    assert collect_sorted_rows(actual, "doc_id", "item_id", "score") == expected


def test_detects_widespread_leak_with_different_edits_per_copy(spark):
    item = random_text(1, 40)
    # Synthetic corruptions. The seeds these copies lack occur only in the intact copy, making them the rarest.
    copies = [
        " ".join(
            f"new{n}x{i}" if i % 5 == 4 else word for i, word in enumerate(item.split())
        )
        for n in range(100)
    ]
    assert_matches_brute_force_alignment(spark, [*copies, item], [item], leaks=101)


def test_detects_partial_leak_of_passage_shared_by_many_items(spark):
    passage = random_text(1, 13)
    items = [f"{passage} {random_text(n, 30)}" for n in range(10, 35)]
    texts = [
        f"{random_text(n, 5)} {passage} {random_text(100 + n, 5)}"
        for n in range(100, 130)
    ]
    assert_matches_brute_force_alignment(spark, texts, items, leaks=750)


def test_finds_best_match_among_scattered_fragments_in_long_text(spark):
    item = random_text(1, 30).split()
    fragments = [item[start : start + 4] for start in range(0, 24, 4)]

    def join_with_padding(parts):
        return " ".join(
            f"{random_text(n, 1_000)} {' '.join(part)}"
            for n, part in enumerate(parts, 10)
        )

    texts = [
        join_with_padding(fragments),
        join_with_padding([item[:20], item, *fragments, item]),
    ]
    actual = find_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, [(7, " ".join(item))])
    )
    assert collect_sorted_rows(actual) == [(1, 7, 1.0, 2_020, 2_050)]


def test_handles_edge_case_rows(spark):
    item = "Wie groß ist die Straße, die nach Süden führt?"
    noisy_text = f"{random_text(1, 120_000)} {item.upper().replace(' ', '!! ')}"
    docs = documents(
        spark, [(1, None), (2, ""), (None, item), *2 * [(3, noisy_text)], (4, "a")]
    )
    items = benchmark(
        spark, [(9, item), (8, item), (8, item), (7, None), (6, "a"), (None, item)]
    )
    clean = [(doc_id, False, 0, None, 0.0) for doc_id in (1, 2, 3, 4)]
    assert collect_sorted_rows(flag_contaminated(docs, items)) == [
        *clean[:2],
        (3, True, 2, 8, 1.0),
        clean[3],
    ]
    assert collect_sorted_rows(flag_contaminated(docs, benchmark(spark, []))) == clean
    assert flag_contaminated(documents(spark, []), items).isEmpty()


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_dir
):
    items = [row["text"].casefold() for row in read_rows(sample_dir, "benchmark")]
    texts = {
        row["doc_id"]: row["text"].casefold()
        for row in read_rows(sample_dir, "documents")
    }
    expected = [
        (id, any(item in text for item in items)) for id, text in sorted(texts.items())
    ]
    assert (
        collect_sorted_rows(
            benchmark_contamination(spark, sample_dir), "doc_id", "contaminated"
        )
        == expected
    )
