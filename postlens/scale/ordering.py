"""Ranks, positions and running aggregates within groups of any size.

These functions match the results of a plain window without sorting each group in a single task.
Group keys must not be null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from postlens.scale.limits import SHARD_ROWS, is_small
from postlens.scale.scratch import materialize
from postlens.scale.skew import lookup_join

Order = Sequence[Column | str]


def top_k(df: DataFrame, keys: Sequence[str], order_by: Order, k: int) -> DataFrame:
    """Return the first `k` rows of each group with a 1-based `rank`. A `k` of 0 keeps all rows."""
    if k < 0:
        raise ValueError(f"the number of rows to keep must not be negative, got {k}")
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if 0 < k <= threshold:
        # Up to the threshold, Spark limits each task to k rows per group before the shuffle.
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumn("rank", row_number().over(window)).filter(f"rank <= {k}")
    ranked = with_rank(df, keys, order_by)
    top_rows = ranked.filter(f"rank <= {k}") if k else ranked
    return top_rows.withColumn("rank", col("rank").cast("int"))


def with_rank(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Add a 1-based `rank` within each group, for any total order."""
    if is_small(df):
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumn("rank", row_number().over(window).cast("long"))
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    numbered = with_presorted_position(
        sorted_df.withColumn("run", spark_partition_id()), keys, ["run"]
    )
    return numbered.select(*df.columns, (col("position") + 1).alias("rank"))


def with_presorted_position(
    df: DataFrame, keys: Sequence[str], run_cols: Sequence[str]
) -> DataFrame:
    """Add a 0-based `position` within each group to rows that are already sorted.

    A run is a contiguous range of one group's rows within one partition, such as a file split.
    `run_cols` identify each run and order the runs within a group.
    """
    indexed = materialize(df.withColumn("stamp", monotonically_increasing_id()))
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(*run_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = coalesce(F.sum("length").over(preceding), lit(0)) - col("first_stamp")
    offsets = (
        indexed.groupBy(*keys, *run_cols)
        .agg(count("*").alias("length"), F.min("stamp").alias("first_stamp"))
        .select(*keys, *run_cols, offset.alias("offset"))
    )
    joined = lookup_join(indexed, offsets, [*keys, *run_cols], spread=["stamp"])
    return joined.select(*df.columns, expr("stamp + offset AS position"))


def with_position(df: DataFrame, keys: Sequence[str], order_by: Column) -> DataFrame:
    """Add a consecutive 0-based `position`. `order_by` must be an integer unique in its group."""
    counted = _with_running_aggregate(
        df.withColumns({"_at": order_by, "_value": lit(1)}),
        keys,
        _block_bits(df),
        F.sum,
        lambda a, b: zeroifnull(a) + zeroifnull(b),
    )
    return counted.select(*df.columns, zeroifnull("_before").alias("position"))


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Column, value: Column
) -> DataFrame:
    """Add `previous`: the last non-null `value` among the group's preceding rows.

    `order_by` must be an integer. Ties are ordered nondeterministically.
    """
    ordered_value = when(
        value.isNotNull(), struct(order_by.alias("at"), value.alias("value"))
    )
    prepared = df.withColumns({"_at": order_by, "_value": ordered_value})
    latest = _with_running_aggregate(prepared, keys, _block_bits(df), F.max, greatest)
    return latest.select(*df.columns, col("_before.value").alias("previous"))


def _block_bits(df: DataFrame) -> list[int]:
    """Return how many bits of a 64-bit sort key index rows per block and blocks per superblock."""
    if is_small(df):
        return []
    row_bits = SHARD_ROWS.of(df).bit_length() - 1
    return [row_bits, (64 - row_bits) // 2]


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    block_bits: Sequence[int],
    aggregate: Callable[[str], Column],
    combine: Callable[[str, str], Column],
) -> DataFrame:
    """Add `_before`, the aggregate of `_value` over the group's rows with a smaller `_at`.

    The high bits of `_at` partition a group into blocks. A window runs within each block, and the
    block totals are accumulated recursively, so every window has a bounded size regardless of
    how the values of `_at` are distributed.
    """
    preceding = Window.orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    if not block_bits:
        return df.withColumn(
            "_before", aggregate("_value").over(preceding.partitionBy(*keys))
        )

    block_keys = [*keys, "_block"]
    blocked = df.withColumn("_block", shiftright("_at", block_bits[0]))
    block_totals = (
        blocked.groupBy(*block_keys)
        .agg(aggregate("_value"))
        .toDF(*keys, "_at", "_value")
    )
    running_totals = _with_running_aggregate(
        block_totals, keys, block_bits[1:], aggregate, combine
    )
    return (
        blocked.withColumn(
            "_within", aggregate("_value").over(preceding.partitionBy(*block_keys))
        )
        .join(
            running_totals.select(*keys, "_at", "_before").toDF(
                *block_keys, "_carried"
            ),
            block_keys,
            "left",
        )
        .select(*df.columns, combine("_carried", "_within").alias("_before"))
    )
