"""Test image pairs and clusters against a brute-force pairwise comparison."""

from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.functions.masks import (
    SIGNATURE_BITS,
    select_optimal_masks,
    covering_masks,
)
from postlens.functions.perceptual import HASHES
from postlens.jobs import images as jobs
from postlens.jobs.media import fetch_media
from postlens.jobs.sql import load_sql
from postlens.operators.buckets import MatchConfig
from postlens.operators.similarity import image_clusters, signature_pairs, signatures
from tests.support import naive
from tests.support.rows import (
    create_df,
    sort_rows,
    read_rows,
    collect_sorted_rows,
    get_file_mtimes,
    write_tables,
)
from tests.support.sql import run_sql

get_expected_clusters = cache(naive.dataset_clusters)
get_expected_images = cache(naive.dataset_images)


@pytest.fixture(params=["sample", "awkward and split"])
def data_dir(request):
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    request.getfixturevalue("split_plans")
    return request.getfixturevalue("awkward_dir")


def rank_cluster_members(data_dir):
    """Yield (dataset_id, cluster_id, [(file, count), ...]), with files in descending usage order."""
    usage_counts = Counter()
    for row in run_sql(load_sql("photo_counts"), data_dir).to_pylist():
        usage_counts[row["dataset_id"], row["file"]] += row["count"]
    for dataset_id, files in get_expected_clusters(data_dir):
        members = [(file, usage_counts[dataset_id, file]) for file in files]
        yield dataset_id, min(files), sorted(
            members, key=lambda member: (-member[1], member[0])
        )


def test_image_pairs(spark, data_dir):
    expected = [
        (d, *pair)
        for d, images in get_expected_images(data_dir).items()
        for pair in naive.pairs(images)
    ]
    assert collect_sorted_rows(jobs.image_pairs(spark, data_dir)) == sorted(expected)


def test_stored_photos_are_matched_offline(spark, awkward_dir, tmp_path):
    fetch_media(spark, awkward_dir, str(tmp_path))
    offline_dir = write_tables(
        tmp_path / "offline", posts=read_rows(awkward_dir, "posts")
    )
    expected = sorted(
        (d, file, min(c), len(c))
        for d, c in get_expected_clusters(awkward_dir)
        for file in c
    )
    assert (
        collect_sorted_rows(jobs.match_media(spark, offline_dir, str(tmp_path)))
        == expected
    )
    mtimes_before = get_file_mtimes(tmp_path / "photos")
    assert not jobs.image_pairs(spark, offline_dir, str(tmp_path)).isEmpty()
    assert get_file_mtimes(tmp_path / "photos") == mtimes_before


def test_photo_matches(spark, data_dir):
    stems = [
        (d, {file.split(".")[0] for file in files})
        for d, files in get_expected_clusters(data_dir)
    ]
    expected = {
        (d, photo, match) for d, group in stems for photo in group for match in group
    }
    assert collect_sorted_rows(jobs.photo_matches(spark, data_dir)) == sorted(expected)


def test_ranked_members(spark, data_dir):
    assert collect_sorted_rows(jobs.cluster_members_ranked(spark, data_dir)) == sorted(
        (dataset_id, file, cluster_id, count, rank)
        for dataset_id, cluster_id, members in rank_cluster_members(data_dir)
        for rank, (file, count) in enumerate(members, 1)
    )


def test_cluster_summary(spark, awkward_dir):
    assert collect_sorted_rows(jobs.cluster_summary(spark, awkward_dir)) == sorted(
        (
            dataset_id,
            cluster_id,
            len(members),
            sum(count for _, count in members),
            *members[0],
        )
        for dataset_id, cluster_id, members in rank_cluster_members(awkward_dir)
    )


def test_cluster_reach(spark, data_dir):
    file_by_url = {
        r["url"]: r["file"]
        for r in run_sql(load_sql("photo_counts"), data_dir).to_pylist()
    }
    posts_by_file = defaultdict(list)
    for row in read_rows(data_dir, "posts"):
        for item in (row["entities"] or {}).get("media") or []:
            if item and item["type"] == "photo" and item["media_url"] is not None:
                posts_by_file[row["dataset_id"], file_by_url[item["media_url"]]].append(
                    row
                )

    expected = []
    for dataset_id, files in get_expected_clusters(data_dir):
        posts = [row for file in files for row in posts_by_file[dataset_id, file]]
        post_ids = {row["id"] for row in posts}
        screen_names = {(row["user"] or {}).get("screen_name") for row in posts} - {
            None
        }
        post_tags = {
            (r["id"], tag["text"])
            for r in posts
            for tag in r["entities"]["hashtags"] or []
            if tag
        }
        tag_counts = Counter(
            tag
            for _, tag in {
                (id, tag.lower()) for id, tag in post_tags if tag is not None
            }
        )
        top_tag = min(tag_counts, key=lambda tag: (-tag_counts[tag], tag), default=None)
        author_count = len({name.lower() for name in screen_names})
        expected.append(
            (
                dataset_id,
                min(files),
                len(post_ids),
                min(post_ids),
                author_count,
                top_tag,
            )
        )
    assert collect_sorted_rows(jobs.image_cluster_reach(spark, data_dir)) == sort_rows(
        expected
    )


def test_threshold_sweep(spark, data_dir):
    expected = []
    for dataset_id, images in get_expected_images(data_dir).items():
        for threshold in range(0, 61, 10):
            pairs = naive.pairs(images, threshold)
            matched_files = {file for pair in pairs for file in pair[:2]}
            expected.append(
                (dataset_id, threshold, len(images), len(pairs), len(matched_files))
            )
    assert collect_sorted_rows(jobs.image_threshold_sweep(spark, data_dir)) == sorted(
        expected
    )


def test_cross_dataset_matching_has_no_false_positives_and_high_recall(
    spark, sample_dir
):
    images = naive.hash_images_by_url(sample_dir)
    assert len(select_optimal_masks(len(images), 40, jobs.DEFAULT_RECALL, seed=0)) > 1
    canonical_urls = {
        hashes: url for url, hashes in sorted(images.items(), reverse=True)
    }
    true_pairs = {
        (*p[:2], p[-1])
        for p in naive.pairs({url: h for h, url in canonical_urls.items()})
    }
    actual_pairs = collect_sorted_rows(jobs.approx_image_pairs(spark, sample_dir))
    assert set(actual_pairs) <= true_pairs
    assert len(set(actual_pairs)) == len(actual_pairs) >= 0.9 * len(true_pairs)

    true_labels = {
        url: min(urls) for urls in naive.components(naive.pairs(images)) for url in urls
    }
    cluster_rows = collect_sorted_rows(jobs.approx_image_clusters(spark, sample_dir))
    labels = {url: cluster_id for url, cluster_id, _ in cluster_rows}
    cluster_sizes = Counter(labels.values())
    assert cluster_rows == [
        (url, labels[url], cluster_sizes[labels[url]]) for url in sorted(images)
    ]
    assert all(
        true_labels.get(url, url) == true_labels.get(label, label)
        for url, label in labels.items()
    )
    assert all(
        labels[url] == labels[canonical_urls[hashes]] for url, hashes in images.items()
    )
    assert sum(labels[a] == labels[b] for a, b, _ in true_pairs) >= 0.9 * len(
        true_pairs
    )


@settings(deadline=None)
@given(
    st.sampled_from([0, 7, 40, 60]),
    st.integers(1, 8),
    st.permutations(range(SIGNATURE_BITS)),
)
def test_at_least_one_covering_mask_excludes_all_differing_bits(
    max_distance, dimension, bits
):
    has_overlap = covering_masks(max_distance, dimension)[:, bits[:max_distance]].any(
        axis=1
    )
    assert not has_overlap.all()


def test_masks_for_larger_collections_have_lower_collision_rate():
    def get_collision_rate(num_images):
        masks = select_optimal_masks(num_images, 40, recall=1, seed=0).view(np.uint64)
        return np.sum(0.5 ** np.bitwise_count(masks).sum(axis=1))

    assert get_collision_rate(1000) == 1
    assert 10 * get_collision_rate(10**8) < get_collision_rate(10**5) < 0.15


@pytest.mark.parametrize(("dimension", "bits_per_part"), [(7, 32), (11, 48)])
def test_covering_masks_have_lower_collision_rate_than_random_codes(
    dimension, bits_per_part
):
    weights = covering_masks(40, dimension).sum(axis=1)
    assert np.mean(0.5**weights) < 0.75**bits_per_part / 2


def generate_near_duplicate_signatures(
    num_originals: int, flips: list[int]
) -> np.ndarray:
    """Generate random signatures, each followed by one variant per bit-flip count in `flips`."""
    rng = np.random.default_rng(5)
    base_bits = np.repeat(
        rng.random((num_originals, SIGNATURE_BITS)) < 0.5, len(flips) + 1, axis=0
    )
    flip_mask = np.arange(SIGNATURE_BITS) < np.tile([0, *flips], num_originals)[:, None]
    return np.packbits(base_bits ^ rng.permuted(flip_mask, axis=1), axis=1).view(
        np.int64
    )


def create_images_df(spark, hashes: np.ndarray):
    names = [f"{n:06}" for n in range(len(hashes))]
    columns = {"scope": [0] * len(names), "name": names, **dict(zip(HASHES, hashes.T))}
    return spark.createDataFrame(pa.table(columns))


def find_brute_force_matches(hashes: np.ndarray) -> set[tuple[str, str]]:
    words = np.ascontiguousarray(hashes.T).view(np.uint64)
    return {
        (f"{a:06}", f"{b:06}")
        for a in range(len(hashes))
        for b in np.flatnonzero(
            sum(np.bitwise_count(word[:a] ^ word[a]) for word in words) <= 40
        )
    }


def test_bucketing_large_collection_finds_matches_at_threshold_boundary(spark):
    hashes = generate_near_duplicate_signatures(4000, flips=[40, 41])
    assert len(select_optimal_masks(len(hashes), 40, recall=1, seed=0)) > 1
    signatures_df = signatures(create_images_df(spark, hashes))
    expected = find_brute_force_matches(hashes)

    def find_pairs(config):
        pairs = collect_sorted_rows(
            signature_pairs(signatures_df, config), "name_a", "name_b"
        )
        return sorted((max(pair), min(pair)) for pair in pairs)

    assert find_pairs(MatchConfig()) == sorted(expected)
    approx_pairs = find_pairs(MatchConfig(recall=0.95, seed=1))
    assert set(approx_pairs) < expected
    assert len(approx_pairs) >= 0.92 * len(expected)
    assert find_pairs(MatchConfig(recall=0.95, seed=1)) == approx_pairs


@pytest.mark.parametrize("known_images", [0, 100])
def test_large_near_duplicate_group_is_clustered_exactly(
    spark, split_plans, known_images
):
    near_duplicates = generate_near_duplicate_signatures(
        1, flips=[0] * 30 + [3] * 90 + [30] * 25 + [40] * 10 + [45] * 5
    )
    other_hashes = generate_near_duplicate_signatures(12, flips=[40, 41])[3:]
    hashes = np.random.default_rng(1).permutation(
        np.concatenate([near_duplicates, other_hashes])
    )

    def compute_expected_clusters(subset):
        return [
            (0, name, min(c), len(c))
            for c in naive.components(find_brute_force_matches(subset))
            for name in c
        ]

    known_labels = {
        name: label
        for _, name, label, _ in compute_expected_clusters(hashes[:known_images])
    }
    known_rows = [
        (0, f"{n:06}", known_labels.get(f"{n:06}")) for n in range(known_images)
    ]
    known_df = (
        create_df(spark, "scope LONG, name STRING, cluster_id STRING", known_rows)
        if known_rows
        else None
    )
    clusters_df = image_clusters(create_images_df(spark, hashes), known=known_df)
    assert collect_sorted_rows(clusters_df) == sorted(compute_expected_clusters(hashes))
