"""Tests comparing sketches with exact counts and trained models with simple baselines."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import array, expr, lit, struct

from postlens.jobs import estimates
from postlens.jobs.sql import load_sql
from postlens.operators import recommend, segments, sketches
from tests.support.rows import create_df, read_rows, collect_sorted_rows
from tests.support.sql import run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def items(row, entity_type, field):
    entities = (row["entities"] or {}).get(entity_type) or []
    return [
        entity[field] for entity in entities if entity and entity[field] is not None
    ]


def extract_hashtags(row):
    return [tag.lower() for tag in items(row, "hashtags", "text")]


def extract_account(row):
    name = (row["user"] or {}).get("screen_name")
    return None if name is None else name.lower()


def compute_exact_counts(rows):
    return (
        len({row["id"] for row in rows}),
        len({extract_account(row) for row in rows} - {None}),
        len({tag for row in rows for tag in extract_hashtags(row)}),
        len({url for row in rows for url in items(row, "urls", "expanded_url")}),
    )


def test_approx_distinct_counts_are_accurate_per_dataset_and_merged(
    spark, data_dir, tmp_path
):
    posts = read_rows(data_dir, "posts")
    actual = collect_sorted_rows(
        estimates.approx_distinct_counts(spark, data_dir, str(tmp_path))
    )
    assert [row[0] for row in actual] == [
        None,
        *sorted({row["dataset_id"] for row in posts}),
    ]
    for dataset_id, row_count, *estimated in actual:
        rows = [row for row in posts if dataset_id in (None, row["dataset_id"])]
        assert row_count == len(rows)
        assert estimated == pytest.approx(compute_exact_counts(rows), rel=0.02)

    sketch_df = spark.read.parquet(str(tmp_path / "dataset_sketches")).filter(
        "dataset_id IN (1, 3)"
    )
    _, _, *estimated = sketches.distinct_estimates(
        sketches.merge_sketches(sketch_df)
    ).first()
    expected = compute_exact_counts(
        [row for row in posts if row["dataset_id"] in (1, 3)]
    )
    assert estimated == pytest.approx(expected, rel=0.02)


def test_frequent_entities_are_reported_and_rare_ones_excluded(spark, data_dir):
    posts = read_rows(data_dir, "posts")
    exact_counts = {
        "hashtag": Counter(tag for row in posts for tag in extract_hashtags(row)),
        "mention": Counter(
            name.lower()
            for row in posts
            for name in items(row, "user_mentions", "screen_name")
        ),
        "url": Counter(
            url for row in posts for url in items(row, "urls", "expanded_url")
        ),
    }
    actual = collect_sorted_rows(estimates.approx_frequent_entities(spark, data_dir))
    for kind, entity, estimate, total in actual:
        assert total == exact_counts[kind].total()
        assert exact_counts[kind][entity] >= 0.001 * total
        assert abs(estimate - exact_counts[kind][entity]) <= math.ceil(0.001 * total)
    for kind, counts in exact_counts.items():
        threshold = 0.002 * counts.total()
        assert {(kind, e) for e, n in counts.items() if n >= threshold} <= {
            row[:2] for row in actual
        }


def test_frequent_entities_when_cardinality_exceeds_sketch_size(spark):
    tag = "CASE WHEN id % 500 = 0 THEN 'often' WHEN id % 1100 = 1 THEN 'seldom' ELSE string(id) END"
    entities = struct(
        array(struct(expr(tag).alias("text"))).alias("hashtags"),
        expr("CAST(NULL AS ARRAY<STRUCT<screen_name: STRING>>) AS user_mentions"),
        expr("CAST(NULL AS ARRAY<STRUCT<expanded_url: STRING>>) AS urls"),
    )
    posts = spark.range(400_000).select(
        lit(1).alias("dataset_id"), entities.alias("entities")
    )
    ((_, entity, estimate, total),) = collect_sorted_rows(
        sketches.frequent_entities(posts)
    )
    assert (entity, estimate, total) == ("often", pytest.approx(800, abs=200), 400_000)


def test_follower_quantiles_are_within_rank_error(spark, data_dir):
    values = defaultdict(list)
    follower_counts = run_sql(load_sql("follower_counts"), data_dir).drop_null()
    for row in follower_counts.sort_by("count").to_pylist():
        values[row["dataset_id"]].append(row["count"])
    actual = collect_sorted_rows(estimates.approx_follower_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == sorted((d, len(v)) for d, v in values.items())
    for dataset_id, n, *quantiles in actual:
        for prob, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((prob - 0.005) * n)
            max_rank = math.ceil((prob + 0.005) * n)
            assert value in values[dataset_id][max(min_rank - 1, 0) : max_rank]


def split_holdout_tags(data_dir):
    """Return the training tags and the held-out tag, each keyed by account.

    Accounts with at least three distinct tags have their most recently adopted tag held out.
    """
    first_use = defaultdict(dict)
    for row in sorted(read_rows(data_dir, "posts"), key=lambda row: row["id"]):
        for tag in extract_hashtags(row):
            first_use[extract_account(row)].setdefault(tag, row["id"])
    first_use.pop(None, None)
    held_out = {
        account: max(tags, key=lambda tag: (tags[tag], tag))
        for account, tags in first_use.items()
        if len(tags) >= 3
    }
    return {a: set(tags) - {held_out.get(a)} for a, tags in first_use.items()}, held_out


def get_validated_suggestions(spark, data_dir, train_tags):
    by_account = defaultdict(list)
    for account, *suggestion in collect_sorted_rows(
        estimates.recommend_hashtags(spark, data_dir)
    ):
        by_account[account].append(suggestion)
    all_tags = set().union(*train_tags.values())
    assert set(by_account) == {
        account for account, tags in train_tags.items() if tags != all_tags
    }
    for account, suggestions in by_account.items():
        ranks, tags, scores = zip(*suggestions)
        assert ranks == tuple(
            range(1, min(10, len(all_tags - train_tags[account])) + 1)
        )
        assert len(set(tags) & (all_tags - train_tags[account])) == len(tags)
        assert list(scores) == sorted(scores, reverse=True)
    return {
        account: [tag for _, tag, _ in rows] for account, rows in by_account.items()
    }


def test_recommender_beats_popularity_baseline_on_holdout(spark, sample_dir):
    train_tags, held_out = split_holdout_tags(sample_dir)
    suggestions = get_validated_suggestions(spark, sample_dir, train_tags)
    accounts_per_tag = Counter(tag for tags in train_tags.values() for tag in tags)
    ranked_tags = sorted(
        accounts_per_tag, key=lambda tag: (-accounts_per_tag[tag], tag)
    )
    baseline = {
        account: [tag for tag in ranked_tags if tag not in train_tags[account]][:10]
        for account in held_out
    }

    def count_hits(tags_by_account):
        return sum(tag in tags_by_account[account] for account, tag in held_out.items())

    assert count_hits(suggestions) >= 1.4 * count_hits(baseline)


def test_recommender_returns_up_to_k_unseen_tags_per_account(
    spark, awkward_dir, split_plans
):
    get_validated_suggestions(spark, awkward_dir, split_holdout_tags(awkward_dir)[0])


def test_recommender_trains_on_all_tags_of_highly_active_account(spark):
    rows = [("busy", f"t{n}") for n in range(100)] + [
        ("fan", f"t{n}") for n in range(0, 100, 2)
    ]
    rows += [(f"crowd{n}", f"popular{m}") for n in range(3) for m in range(50)]
    pairs = create_df(spark, "account STRING, hashtag STRING", rows)
    suggestions = collect_sorted_rows(recommend.recommend_hashtags(pairs, k=50, seed=3))
    assert {row[2] for row in suggestions if row[0] == "fan"} == {
        f"t{n}" for n in range(1, 100, 2)
    }
    assert (
        collect_sorted_rows(
            recommend.recommend_hashtags(pairs.repartition(5), k=50, seed=3)
        )
        == suggestions
    )


def test_recommender_falls_back_to_popular_tags(spark):
    pairs = create_df(spark, "account STRING, hashtag STRING", ["ax", "by", "cy", "dz"])
    suggestions = recommend.recommend_hashtags(pairs).filter("account = 'a'")
    assert collect_sorted_rows(suggestions, "rank", "hashtag") == [(1, "y"), (2, "z")]


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def compute_best_k_means_cost(points, num_runs=10):
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_runs):
        centroids = rng.choice(np.unique(points, axis=0), 4, replace=False)
        for _ in range(100):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == n].mean(axis=0) for n in np.unique(labels)]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def test_segments_use_latest_profiles_and_approach_k_means_baseline(spark, data_dir):
    posts, profiles = read_rows(data_dir, "posts"), {}
    for row in sorted(posts, key=lambda row: (row["dataset_id"], row["seq"])):
        features = [
            (row["user"] or {}).get(f"{n}_count")
            for n in ("followers", "friends", "statuses")
        ]
        if (
            extract_account(row) is not None
            and None not in features
            and min(features) >= 0
        ):
            profiles[extract_account(row)] = features
    actual = collect_sorted_rows(estimates.author_segments(spark, data_dir))
    assert [row[:4] for row in actual] == sorted(
        (name, *f) for name, f in profiles.items()
    )

    points = np.log1p([row[1:4] for row in actual])
    labels = np.array([row[4] for row in actual])
    centroids = np.array([points[labels == n].mean(axis=0) for n in range(4)])
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert (
        np.mean(squared_distances(points, centroids).argmin(axis=1) == labels) >= 0.98
    )
    assert (
        (points - centroids[labels]) ** 2
    ).sum() <= 1.25 * compute_best_k_means_cost(points)


def test_segment_count_is_capped_by_distinct_profiles(spark):
    rows = [("a", 900, 1, 1), ("b", 3, 1, 1), ("c", 900, 1, 1)]
    profiles = create_df(
        spark, "account STRING, followers LONG, friends LONG, statuses LONG", rows
    )
    actual = collect_sorted_rows(
        segments.segment_accounts(profiles), "account", "segment"
    )
    assert actual == [("a", 1), ("b", 0), ("c", 1)]
