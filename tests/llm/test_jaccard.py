"""Tests for the Jaccard similarity join, using brute-force pairwise comparison as the reference."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from postlens.llm.jaccard import JaccardJoin
from postlens.llm.jobs import near_duplicate_classes
from postlens.llm.minhash import MinHashTest, posterior_tail_probability
from tests.llm.support import documents, apply_random_edits, random_text
from tests.support import naive
from tests.support.rows import read_rows, collect_sorted_rows


def shingles(text):
    words = text.split()
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))} - {()}


def reference_similar_pairs(texts: dict, threshold=0.8):
    sets = sorted(
        (id, shingle_set)
        for id, text in texts.items()
        if (shingle_set := shingles(text))
    )
    overlaps = (
        (a, b, len(x & y), len(x) + len(y)) for (a, x), (b, y) in combinations(sets, 2)
    )
    scored_pairs = (
        (a, b, overlap / (total - overlap)) for a, b, overlap, total in overlaps
    )
    return [pair for pair in scored_pairs if pair[2] >= threshold]


def reference_clusters(texts: dict, threshold=0.8):
    edges = reference_similar_pairs(texts, threshold)
    cluster_ids = {
        id: min(component) for component in naive.components(edges) for id in component
    }
    degree = Counter(id for edge in edges for id in edge[:2])
    return [(id, cluster_ids.get(id, id), degree[id]) for id in sorted(texts)]


def test_dense_cluster_chain_and_shared_passage_match_reference(spark, plan):
    original = random_text(1, 150)
    passage = random_text(2, 60)
    words = random_text(3, 400).split()
    near_duplicates = [apply_random_edits(original, n, n % 6) for n in range(70)]
    sliding_windows = [" ".join(words[n : n + 100]) for n in range(0, 300, 9)]
    shared_passage_texts = [f"{passage} {random_text(n, n - 5)}" for n in range(10, 40)]
    texts = dict(
        enumerate(
            near_duplicates
            + sliding_windows
            + shared_passage_texts
            + sliding_windows[:3]
        )
    )

    join = JaccardJoin(documents(spark, texts.items()))
    clusters = collect_sorted_rows(join.classes())
    assert [row[:3] for row in clusters] == reference_clusters(texts)
    canonical_ids = {row[3] for row in clusters}
    assert len(canonical_ids) == len(
        {frozenset(shingles(text)) for text in texts.values()}
    )
    assert collect_sorted_rows(join.pairs()) == [
        pair for pair in reference_similar_pairs(texts) if canonical_ids >= {*pair[:2]}
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_similarity_threshold_is_inclusive(spark, threshold):
    words = random_text(1, 104).split()
    texts = {n: " ".join(words[: n + 4]) for n in (100, 80, 79, 50, 49)}
    actual = JaccardJoin(documents(spark, texts.items()), threshold).pairs()
    assert collect_sorted_rows(actual) == reference_similar_pairs(texts, threshold)


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    minhash = MinHashTest(0.8, 1e-8)
    rng = np.random.default_rng(0)
    num_pairs = 3_000

    def count_retained(num_shared, num_unique):
        values = rng.integers(
            0, 2**64, (num_pairs, num_shared + 2 * num_unique), np.uint64
        )
        sets = np.concatenate(
            [values[:, : num_shared + num_unique], values[:, num_unique:]]
        )
        signatures = minhash.signatures(
            sets.ravel(), np.arange(len(sets) + 1) * (num_shared + num_unique)
        )
        return minhash.prune(signatures, np.arange(len(sets)).reshape(2, -1)).shape[1]

    assert (count_retained(80, 10), count_retained(8, 1), count_retained(40, 30)) == (
        num_pairs,
        num_pairs,
        0,
    )


def test_posterior_matches_numerical_integration():
    similarity = np.linspace(0, 1, 200_001)
    likelihood = similarity**25 * (1 - similarity) ** 7
    expected = likelihood[similarity >= 0.8].sum() / likelihood.sum()
    assert posterior_tail_probability(0.8, 25, 32) == pytest.approx(expected, abs=1e-4)


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 120_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "a b"),
        (5, "a\nb"),
        (5, "a\nb"),
        (None, "a b"),
    ]
    rows += [(-6, long_text), (2**62, apply_random_edits(long_text, 1, 500))]
    assert collect_sorted_rows(JaccardJoin(documents(spark, rows)).classes()) == [
        (-6, -6, 1, -6),
        *((id, id, 0, id) for id in (1, 2, 3)),
        (4, 4, 1, 4),
        (5, 4, 1, 4),
        (2**62, -6, 1, 2**62),
    ]
    assert JaccardJoin(documents(spark, [])).classes().isEmpty()


def test_sample_document_clusters_match_reference(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    actual = near_duplicate_classes(spark, sample_dir)
    assert collect_sorted_rows(
        actual, "doc_id", "class_id", "n_links"
    ) == reference_clusters(texts)
