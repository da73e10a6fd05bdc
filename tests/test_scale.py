"""Test that skew-handling helpers return the same rows as the equivalent Spark operations."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    last,
    lit,
    repeat,
    row_number,
    spark_partition_id,
)

from postlens.filesystem import Location
from postlens.scale import skew
from postlens.scale.limits import TILE_ROWS
from postlens.scale.ordering import top_k, with_position, with_previous, with_rank
from postlens.scale.scratch import SHARED_FOLDER_SETTING, materialize, scratch_scope
from tests.support.rows import create_df, collect_sorted_rows


@pytest.fixture
def rows(spark):
    rng = Random(3)
    sort_keys = {
        *range(-70, 200),
        -(2**63),
        2**63 - 1,
        *(rng.getrandbits(62) for _ in range(60)),
    }
    records = [
        (rng.choice("aaaabc"), sort_key, rng.choice([None, None, sort_key % 7]))
        for sort_key in sort_keys
    ]
    return create_df(spark, "key STRING, at BIGINT, value BIGINT", records)


@pytest.fixture
def table(spark):
    return create_df(
        spark, "key STRING, label STRING", [("a", "A"), ("b", "B"), ("z", "Z")]
    )


def test_positions_are_contiguous_for_skewed_sort_keys(rows, plan):
    expected_df = rows.withColumn(
        "p", row_number().over(Window.partitionBy("key").orderBy("at")) - 1
    )
    assert collect_sorted_rows(
        with_position(rows, ["key"], col("at"))
    ) == collect_sorted_rows(expected_df)


def test_previous_value_is_forward_filled_across_blocks(rows, plan):
    window = (
        Window.partitionBy("key")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = rows.withColumn(
        "previous", last("value", ignorenulls=True).over(window)
    )
    assert collect_sorted_rows(
        with_previous(rows, ["key"], col("at"), col("value"))
    ) == collect_sorted_rows(expected_df)


def test_ranks_are_contiguous_when_group_spans_partitions(spark, rows, split_plans):
    order_by = [desc("value"), "at"]
    expected_df = rows.withColumn(
        "rank", row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        ranked_df = with_rank(rows, ["key"], order_by)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert collect_sorted_rows(ranked_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("k", [0, 3, 5000])
def test_top_k_limits_rows_per_group_unless_k_is_zero(rows, plan, k):
    group_sizes = Counter(key for (key,) in collect_sorted_rows(rows, "key"))
    expected = [
        (key, n + 1)
        for key in sorted(group_sizes)
        for n in range(min(group_sizes[key], k or 10**6))
    ]
    assert (
        collect_sorted_rows(top_k(rows, ["key"], ["at"], k), "key", "rank") == expected
    )


def test_top_k_rejects_negative_k(rows):
    with pytest.raises(ValueError):
        top_k(rows, ["key"], ["at"], -1)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(rows, table, plan, how):
    joined_df = skew.lookup_join(rows, table, ["key"], how, spread=["at"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        rows.join(table, "key", how)
    )


def test_lookup_join_broadcasts_small_table(spark, table, capsys):
    large_df = spark.range(5_000_000).selectExpr("IF(id = 7, 'z', 'x') AS key", "id")
    joined_df = skew.lookup_join(large_df, table, ["key"], spread=["id"])
    joined_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert collect_sorted_rows(joined_df) == [("z", 7, "Z")]


def test_tiled_self_join_returns_each_matching_pair_once(rows, plan):
    hot_keys_df = skew.find_keys_over_limit(rows, ["key"], TILE_ROWS.of(rows))
    pairs_df = skew.tiled_self_join(
        rows, ["key"], "at", expr("value_a = value_b"), hot_keys_df
    )
    expected = [
        [left.at, right.at]
        for left, right in combinations(rows.dropna().orderBy("at").collect(), 2)
        if (left.key, left.value) == (right.key, right.value)
    ]
    assert (
        sorted(map(sorted, collect_sorted_rows(pairs_df, "at_a", "at_b"))) == expected
    )


def test_hot_keys_exceeding_broadcast_limit_are_retained(
    rows, table, split_plans, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 1)
    assert skew.find_hot_keys(rows, ["key"]).count() == 3
    joined_df = skew.salted_join(rows, table, ["key"], spread=["at"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        rows.join(table, "key")
    )


@pytest.mark.parametrize(("width", "broadcast"), [(10, True), (100_000, False)])
def test_broadcast_depends_on_uncompressed_table_size(spark, capsys, width, broadcast):
    compressible_df = spark.range(1000).withColumn("body", repeat(lit("x"), width))
    skew.pair_join(spark.range(5), compressible_df, ["id"]).explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast


def test_shard_sizes_stay_below_twice_the_limit(rows, split_plans):
    sharded_df = skew.with_shard(
        rows, ["key"], skew.find_hot_keys(rows, ["key"]), ["at"]
    )
    assert (
        max(Counter(collect_sorted_rows(sharded_df, "key", "shard")).values()) < 2 * 32
    )


def test_hot_key_pairs_are_complete_and_distributed_across_partitions(rows, plan):
    hot_key_df = rows.filter("key = 'a'").select("key", "at")
    pairs_df = skew.pair_join(
        hot_key_df, hot_key_df.withColumnRenamed("at", "other"), ["key"]
    )
    actual = pairs_df.withColumn("task", spark_partition_id()).collect()
    assert (
        len(actual)
        == len({(row.at, row.other) for row in actual})
        == hot_key_df.count() ** 2
    )
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 4


def test_intermediate_tables_are_written_to_shared_directory(spark, rows):
    materialized_df = materialize(rows)
    assert all(
        spark.conf.get(SHARED_FOLDER_SETTING) in file
        for file in materialized_df.inputFiles()
    )
    assert materialize(materialized_df) is materialized_df
    assert collect_sorted_rows(materialized_df) == collect_sorted_rows(rows)


def test_scratch_scope_deletes_only_its_own_tables(spark, rows):
    unscoped_file = materialize(rows).inputFiles()[0]
    with scratch_scope(spark):
        scoped_file = materialize(rows).inputFiles()[0]
    assert Location(spark, unscoped_file).exists()
    assert not Location(spark, scoped_file).exists()
