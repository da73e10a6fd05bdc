"""Test store commits and incremental batch updates."""

import pytest
from pyspark.sql.functions import expr

from postlens.jobs import deliveries
from postlens.operators.authors import follower_counts
from postlens.operators.entities import entity_counts
from postlens.plans.incremental import EntityCounters, FollowerCounts, ImageClusters
from postlens.sources.store import (
    NUM_STORE_PARTITIONS,
    DatasetStore,
    MergedTable,
    Store,
    keep_last,
)
from postlens.sources.tables import read_table
from tests.support import naive
from tests.support.pictures import fade, generate_image, png
from tests.support.rows import create_df, post, collect_sorted_rows, write_tables
from tests.support.web import CountingFetcher


def test_failed_commit_is_not_visible_to_readers(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(RuntimeError), store.commit("day 1/2_a") as commit:
        commit.write("numbers", spark.range(5))
        raise RuntimeError("made-up crash")
    with pytest.raises(FileNotFoundError):
        store.appended("numbers")

    with store.commit("day 1/2_a") as commit:
        commit.write("numbers", spark.range(2))
    assert store.has("day 1/2_a")
    assert collect_sorted_rows(Store(spark, str(tmp_path)).appended("numbers")) == [
        (0,),
        (1,),
    ]


def test_compaction_preserves_rows_and_limits_files_read(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), keep_last(["key"]), fold_every=2)
    for n in range(6):
        rows = [("changing", n if n < 5 else None), (f"only {n}", n)]
        table.add(
            create_df(spark, "key STRING, value INT", rows).coalesce(1), f"delivery {n}"
        )
    assert collect_sorted_rows(table.read()) == [
        ("changing", None),
        *((f"only {n}", n) for n in range(6)),
    ]
    assert collect_sorted_rows(table.read(after="delivery 0")) == [
        ("changing", 0),
        ("only 0", 0),
    ]
    assert len(table.read().inputFiles()) == 2


@pytest.mark.parametrize(
    "shelf", [None, "dataset_id DIV 64"], ids=["shared", "per block"]
)
def test_reads_dataset_from_shared_and_per_block_partitions(spark, tmp_path, shelf):
    dataset_ids = [-(2**63), -64, -1, 5, 5 + 64 * NUM_STORE_PARTITIONS, 2**63 - 1]
    datasets_df = create_df(spark, "dataset_id BIGINT", [(n,) for n in dataset_ids])
    store = DatasetStore(spark, str(tmp_path))
    with store.replace(datasets_df) as commit:
        commit.write("rows", datasets_df, shelf and expr(shelf))
    assert [collect_sorted_rows(store.read("rows", n)) for n in dataset_ids] == [
        [(n,)] for n in dataset_ids
    ]


def apply_out_of_order_batches(store, posts_df):
    """Apply three interleaved batches out of order, replaying one of them."""
    for batch_id in (2, 0, 2, 1):
        store.add(posts_df.filter(f"pmod(seq, 3) = {batch_id}"), f"part {batch_id}")
    return store


def test_incremental_counts_match_full_recompute(spark, awkward_dir, tmp_path):
    posts_df = read_table(spark, awkward_dir, "posts")
    counters = apply_out_of_order_batches(
        EntityCounters(spark, str(tmp_path)), posts_df
    )
    assert collect_sorted_rows(counters.table.read()) == collect_sorted_rows(
        entity_counts(posts_df)
    )


def test_late_arriving_record_does_not_overwrite_newer_record(
    spark, awkward_dir, tmp_path
):
    posts_df = read_table(spark, awkward_dir, "posts")
    followers = apply_out_of_order_batches(
        FollowerCounts(spark, str(tmp_path)), posts_df
    )
    assert collect_sorted_rows(
        followers.table.read().drop("seq")
    ) == collect_sorted_rows(follower_counts(posts_df))


def test_incremental_clusters_match_full_recompute(spark, awkward_dir, tmp_path):
    fetcher = CountingFetcher(read_table(spark, awkward_dir, "media_responses"))
    store = apply_out_of_order_batches(
        ImageClusters(spark, str(tmp_path), fetcher),
        read_table(spark, awkward_dir, "posts"),
    )
    expected = [
        (d, file, min(files))
        for d, files in naive.dataset_clusters(awkward_dir)
        for file in files
    ]
    assert collect_sorted_rows(store.clusters()) == sorted(expected)
    assert set(fetcher.requested.values()) == {1}


def test_new_photos_merge_clusters_and_updated_content_splits_them(
    spark, tmp_path, plan
):
    contents = {
        f"http://a/{n:02}": png(frame) for n, frame in enumerate(fade(2, 3, 12))
    }
    contents |= {f"http://z/{n:02}": png(generate_image(10 + n)) for n in range(2, 10)}
    responses_df = create_df(
        spark,
        "media_responses",
        [(url, 200, None, content) for url, content in contents.items()],
    )
    store = ImageClusters(spark, str(tmp_path), CountingFetcher(responses_df))

    def add_batch_and_get_clusters(batch_id, host, photo_ids):
        urls = [f"http://{host}/{n:02}" for n in photo_ids]
        store.add(create_df(spark, "posts", [post(0, photos=urls)]), batch_id)
        return collect_sorted_rows(store.clusters(), "file", "cluster_id")

    separate_clusters = [("00", "00"), ("01", "00"), ("10", "10"), ("11", "10")]
    assert add_batch_and_get_clusters("ends", "a", [0, 1, 10, 11]) == separate_clusters
    assert add_batch_and_get_clusters("middle", "a", range(2, 10)) == [
        (f"{n:02}", "00") for n in range(12)
    ]
    assert (1, "11", "00", "10") in collect_sorted_rows(store.changes_since("ends"))
    assert (
        add_batch_and_get_clusters("replaced", "z", range(2, 10)) == separate_clusters
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (deliveries.add_to_entity_counters, [(1, "photo", "p", 2)]),
        (deliveries.add_to_follower_counts, [(1, "Ann", 2, 20)]),
        (deliveries.add_to_image_clusters, [(1, "p.1", "p.1"), (1, "p.2", "p.1")]),
    ],
)
def test_incremental_job_merges_with_previous_runs(spark, tmp_path, job, expected):
    for day in (2, 1, 2):
        data_dir = write_tables(
            tmp_path / f"day{day}",
            posts=[
                post(day, photos=[f"p.{day}"], profile={"followers_count": 10 * day})
            ],
            media_responses=[(f"p.{day}", 200, None, png(generate_image(1)))],
        )
        result_df = job(
            spark, data_dir, str(tmp_path / "stored"), delivery=f"day {day}"
        )
    assert collect_sorted_rows(result_df) == expected
