"""Unit tests for the aggregation rules, using hand-written inputs."""

import pytest

from postlens.operators import authors, catalog, compare, entities, panels
from postlens.operators.flatten import FLAT_COLUMNS, flatten_posts
from tests.support.rows import (
    BASE_TIMESTAMP,
    dataset,
    create_df,
    post,
    collect_sorted_rows,
)


def test_counts_include_duplicates_and_indexes_deduplicate(spark):
    duplicate = post(0, id=1, tags=["Spark", "SPARK", None])
    posts = create_df(
        spark,
        "posts",
        [duplicate, duplicate | {"seq": 1}, post(2, id=2, tags=["spark"])],
    )
    assert collect_sorted_rows(entities.hashtag_counts(posts)) == [(1, "spark", 5)]
    index = collect_sorted_rows(entities.entity_index(posts), "entity", "post_id")
    assert index == [("spark", 1), ("spark", 2)]
    assert collect_sorted_rows(entities.distinct_post_ids(posts)) == [
        (1, 1, 2, 0),
        (1, 2, 1, 2),
    ]


def test_hashtags_are_lowercased_with_full_unicode_case_mapping(spark):
    tags = ["İstanbul", "ΟΔΟΣ", "STRAẞE"]
    counts = entities.hashtag_counts(create_df(spark, "posts", [post(0, tags=tags)]))
    assert collect_sorted_rows(counts, "hashtag") == sorted(
        (tag.lower(),) for tag in tags
    )


def test_mention_counts_ignore_case_but_edges_preserve_it(spark):
    posts = create_df(spark, "posts", [post(0, mentions=["Bob", "BOB", "Ann"])])
    assert collect_sorted_rows(entities.mention_counts(posts)) == [
        (1, "ann", 1),
        (1, "bob", 2),
    ]
    edges = collect_sorted_rows(entities.mention_edges(posts), "from_user", "to_user")
    assert edges == [("Ann", "Ann"), ("Ann", "BOB"), ("Ann", "Bob")]


def test_photos_are_counted_by_url_and_indexed_by_stem(spark):
    row = post(
        0, photos=["http://x/a/p.jpg", "http://x/a/p.jpg", "http://x/b/p.large.png"]
    )
    row["entities"]["media"].insert(0, {"type": "video", "media_url": "http://x/v.mp4"})
    posts = create_df(spark, "posts", [row])
    counts = collect_sorted_rows(entities.photo_counts(posts), "file", "count")
    assert counts == [("p.jpg", 2), ("p.large.png", 1)]
    assert collect_sorted_rows(entities.entity_counts(posts)) == [(1, "photo", "p", 3)]


def test_followers_use_latest_record_and_ratio_uses_latest_valid_record(spark):
    def make_post(seq, author, followers, friends):
        return post(
            seq,
            author=author,
            profile={"followers_count": followers, "friends_count": friends},
        )

    posts = create_df(
        spark,
        "posts",
        [
            make_post(5, "Ann", 7, 0),
            make_post(1, "Ann", 10, 4),
            make_post(2, "Bob", 5, 0),
        ],
    )
    assert collect_sorted_rows(authors.follower_counts(posts)) == [
        (1, "Ann", 7),
        (1, "Bob", 5),
    ]
    assert collect_sorted_rows(authors.follow_ratios(posts)) == [(1, "Ann", 2.5)]


def test_top_hashtags_break_ties_by_hashtag_descending(spark):
    posts = create_df(spark, "posts", [post(0, tags=list("aabbc"))])
    assert collect_sorted_rows(panels.top_hashtags(posts, 2), "rank", "hashtag") == [
        (1, "b"),
        (2, "a"),
    ]
    assert panels.top_hashtags(posts, 0).count() == 3


def test_flatten_distinguishes_empty_from_null_arrays(spark):
    flat_row = flatten_posts(
        create_df(spark, "posts", [post(0, id=5, urls=["a", None, "a"])])
    ).first()
    assert len(FLAT_COLUMNS) == 34
    assert (flat_row.hashtags, flat_row.urls, flat_row.media, flat_row.user_urls) == (
        "",
        "a a",
        None,
        "",
    )
    assert flat_row.tweet_url == "https://twitter.com/Ann/status/5"


def test_comparison_table_pivots_counts_and_rejects_unknown_base(spark):
    datasets = create_df(spark, "datasets", [dataset(1), dataset(2), dataset(3)])
    comparison_pairs = create_df(
        spark, "comparisons", [(2, 1), (2, 1), (2, 3), (2, 99), (2, None), (98, 1)]
    )
    posts = create_df(
        spark, "posts", [post(0, 2, tags=["a", "a"]), post(0, 1, tags=3 * ["null"])]
    )
    members = compare.comparison_members(comparison_pairs, datasets)
    counts = entities.hashtag_counts(posts)

    table = compare.comparison_table(members, counts, base_id=2)
    assert table.columns == ["hashtag", "count_1", "count_2", "count_3"]
    assert [tuple(row) for row in table.collect()] == [
        ("a", 0, 2, 0),
        ("null", 3, 0, 0),
    ]
    assert collect_sorted_rows(compare.unknown_bases(comparison_pairs, datasets)) == [
        (98,)
    ]
    with pytest.raises(ValueError, match="98"):
        compare.comparison_table(members, counts, base_id=98)


def test_viewer_sees_owned_and_published_datasets(spark):
    rows = [
        dataset(1),
        dataset(2, user="Ann"),
        dataset(3, user="bob", published=BASE_TIMESTAMP),
    ]
    datasets = create_df(spark, "datasets", rows)
    assert collect_sorted_rows(
        catalog.filter_visible_datasets(datasets, "ann"), "dataset_id"
    ) == [(1,), (3,)]
    assert collect_sorted_rows(
        catalog.filter_visible_datasets(datasets, None), "dataset_id"
    ) == [(3,)]
    selected = catalog.select_datasets(datasets, ids=[1, 9], date_paths=["folder-2"])
    assert collect_sorted_rows(selected, "dataset_id") == [(1,), (2,)]
