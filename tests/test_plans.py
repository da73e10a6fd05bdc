"""Test physical plan properties that affect performance on a large cluster."""

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from postlens.operators import authors, entities, media, panels, search, timeline
from postlens.operators.catalog import filter_by_datasets
from postlens.operators.flatten import flatten_posts
from postlens.operators.parsing import check_lines
from postlens.scale.limits import SMALL_BYTES
from postlens.scale.scratch import materialize, scratch_path, scratch_scope
from postlens.sources.store import DatasetStore
from postlens.sources.tables import read_table
from postlens.sources.web import recorded_fetcher
from tests.support.rows import create_df, post, collect_sorted_rows, write_tables


@pytest.fixture
def posts(spark, awkward_dir):
    return read_table(spark, awkward_dir, "posts")


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize(
    ("operator", "leaves"),
    [
        (entities.hashtag_counts, "dataset_id text"),
        (entities.photo_counts, "dataset_id type media_url"),
        (entities.entity_counts, "dataset_id text screen_name type media_url"),
        (entities.mention_edges, "dataset_id seq screen_name screen_name"),
        (authors.follower_counts, "dataset_id seq screen_name followers_count"),
        (panels.top_links, "dataset_id expanded_url"),
        (timeline.hourly_volume, "dataset_id id created_at id_str screen_name"),
    ],
)
def test_uses_single_scan_with_nested_schema_pruning(posts, explain, operator, leaves):
    (schema,) = re.findall(r"ReadSchema: (.*)", explain(operator(posts)))
    assert re.findall(r"(\w+):(?!struct|array)", schema) == leaves.split()


@pytest.mark.parametrize("operator", [entities.hashtag_edges, flatten_posts])
def test_row_wise_transforms_avoid_shuffles_and_python_udfs(posts, explain, operator):
    assert not re.search("Exchange|Python|Arrow", explain(operator(posts)))


def test_rank_limit_is_applied_before_shuffle(posts, explain):
    assert re.search(
        r"row_number\(\), 24, Partial", explain(panels.top_hashtags(posts))
    )


def test_valid_line_is_parsed_once(spark, awkward_dir, explain):
    validated_df = check_lines(read_table(spark, awkward_dir, "post_lines"))
    assert explain(validated_df.select("post", "line")).count("from_json") == 1


@pytest.mark.parametrize(
    "operator", [lambda df: filter_by_datasets(df, df.select("dataset_id").distinct())]
)
def test_large_dataset_is_distributed_across_partitions(spark, split_plans, operator):
    skewed_df = spark.range(5000).selectExpr(
        "id DIV 4990 AS dataset_id", "id AS seq", "'' AS id_str"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        rows = collect_sorted_rows(
            operator(skewed_df).withColumn("task", spark_partition_id())
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(Counter(row[-1] for row in rows).values()) < 5000 / 4


def test_single_dataset_read_uses_partition_pruning_and_predicate_pushdown(
    spark, tmp_path, explain
):
    store = DatasetStore(spark, str(tmp_path))
    datasets_df = spark.range(200).toDF("dataset_id")
    with store.replace(datasets_df) as commit:
        commit.write("rows", datasets_df)
    plan = explain(store.read("rows", dataset_id=130))
    assert re.search(r"PartitionFilters: .*shelf#\d+L IN \(2,-1\)", plan)
    assert "EqualTo(dataset_id,130)" in plan


def count_column_shuffles(column: str, plan: str) -> int:
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", plan))


def test_photo_bytes_are_shuffled_once(spark, awkward_dir, posts, explain, split_plans):
    fetcher = recorded_fetcher(read_table(spark, awkward_dir, "media_responses"))
    downloads_df = media.download_with_contents(
        materialize(media.photo_requests(posts)), fetcher
    )
    plan = explain(downloads_df)
    assert (
        count_column_shuffles("content", plan) + count_column_shuffles("first", plan)
        == 1
    )

    downloads_df = materialize(downloads_df)
    contents_df = media.file_contents(
        downloads_df.filter("rivals IS NULL"), media.successful_downloads(downloads_df)
    )
    contents_df.collect()
    final_plan = explain(contents_df).partition("== Initial Plan ==")[0]
    assert "Exchange" not in final_plan


@pytest.fixture
def large_archive(spark, tmp_path):
    """Yield 20,000 posts with identical text. They exceed `SMALL_BYTES`; a short ID list does not."""
    rows = [
        post(n, text="common words") | {"archive_id": 10**12 + 7 * n}
        for n in range(20_000)
    ]
    spark.conf.set(SMALL_BYTES.key, 50_000)
    yield read_table(spark, write_tables(tmp_path, archive_posts=rows), "archive_posts")
    spark.conf.unset(SMALL_BYTES.key)


def test_search_materializes_roughly_the_requested_row_count(spark, large_archive):
    schema = "request_id LONG, text STRING, requested_count LONG"
    searches_df = create_df(spark, schema, [(1, "common", 99)])
    with scratch_scope(spark):
        actual = collect_sorted_rows(
            search.collect_posts(searches_df, large_archive), "seq", "archive_id"
        )
        scratch_files = Path(scratch_path(spark, "probe")).parent.rglob("*.parquet")
        assert (
            99 <= max(pq.read_metadata(file).num_rows for file in scratch_files) < 110
        )
    assert actual == [(n, 10**12 + 7 * n) for n in range(99)]


def test_rehydrate_filters_archive_with_broadcast_semi_join(spark, large_archive):
    rehydrated_df = search.rehydrate(
        create_df(spark, "posts", [post(5)]), large_archive
    )
    assert [(row.id_str, row.text) for row in rehydrated_df.collect()] == [
        ("1005", "common words")
    ]
    plan = rehydrated_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"BroadcastHashJoin \[archive_id.*LeftSemi", plan)
    assert "Aggregate" not in plan
