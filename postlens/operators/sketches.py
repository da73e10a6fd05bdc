"""Approximate statistics from compact, mergeable sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lower,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from postlens.functions.posts import AUTHOR, HASHTAGS, LINKS, MENTIONS
from postlens.operators.authors import follower_counts

SKETCH_COLUMNS = ["posts", "authors", "hashtags", "urls"]
MIN_FREQUENT_SHARE = 0.002

# HyperLogLog with 2^14 registers: a standard error of 0.8% in at most 16 KiB.
_REGISTER_BITS = 14
# Pre-merge sketches in groups of this many partitions, so no single task has to merge them all.
_SKETCHES_PER_MERGE = 1_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def _explode_values(
    posts: DataFrame, arrays: dict[str, Column], exact_kind: str
) -> DataFrame:
    """Explode `arrays` into (dataset_id, kind, value) rows, dropping nulls.

    Values are lowercased for every kind except `exact_kind`.
    """
    value = when(col("kind") == exact_kind, col("item")).otherwise(lower("item"))
    return (
        posts.select(
            "dataset_id", *(items.alias(kind) for kind, items in arrays.items())
        )
        .unpivot("dataset_id", list(arrays), "kind", "items")
        .select("dataset_id", "kind", explode("items").alias("item"))
        .filter("item IS NOT NULL")
        .select("dataset_id", "kind", value.alias("value"))
    )


def dataset_sketches(posts: DataFrame) -> DataFrame:
    """Return `dataset_id`, an exact `lines` count and an HLL sketch for each of `SKETCH_COLUMNS`."""
    arrays = [array(col("id").cast("string")), array(AUTHOR), col(HASHTAGS), col(LINKS)]
    # Values are hashed first because the sketch would ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("value"), _REGISTER_BITS)
    sketches_by_kind = (
        _explode_values(posts, dict(zip(SKETCH_COLUMNS, arrays)), exact_kind="urls")
        .groupBy("dataset_id", "kind")
        .agg(count("*").alias("values"), sketch.alias("sketch"))
    )

    def pivot_kind(kind: str, column: str) -> Column:
        return F.max(when(col("kind") == kind, col(column)))

    return sketches_by_kind.groupBy("dataset_id").agg(
        pivot_kind("posts", "values").alias("lines"),
        *(pivot_kind(kind, "sketch").alias(kind) for kind in SKETCH_COLUMNS),
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the rows of `dataset_sketches` into a single row with a null `dataset_id`."""
    return sketches.agg(
        lit(None).cast("long").alias("dataset_id"),
        zeroifnull(F.sum("lines")).alias("lines"),
        *(hll_union_agg(kind, True).alias(kind) for kind in SKETCH_COLUMNS),
    )


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Replace each sketch with its estimated distinct count."""
    return sketches.withColumns(
        {kind: zeroifnull(hll_sketch_estimate(kind)) for kind in SKETCH_COLUMNS}
    )


def frequent_entities(
    posts: DataFrame, min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Return (kind, entity, estimate, total) for frequent hashtags, mentions and URLs.

    Counts cover all datasets. Every entity with at least `min_share` of its kind's occurrences is
    reported, and none with less than half of that. Each task keeps a fixed-size frequent-items
    sketch, with enough counters to keep the error below a quarter of `min_share`.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError(f"min_share must lie between 0.0001 and 1, got {min_share}")
    arrays = {"hashtag": col(HASHTAGS), "mention": col(MENTIONS), "url": col(LINKS)}
    sketch = expr(f"approx_top_k_accumulate(value, {round(16 / min_share)}) AS sketch")
    top_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch), {round(2 / min_share)})"
    )
    return (
        _explode_values(posts, arrays, exact_kind="url")
        .withColumn("branch", floor(spark_partition_id() / _SKETCHES_PER_MERGE))
        .groupBy("kind", "branch")
        .agg(sketch, count("*").alias("count"))
        .groupBy("kind")
        .agg(top_items.alias("leaders"), F.sum("count").alias("total"))
        .select("kind", inline("leaders").alias("entity", "estimate"), "total")
        .filter(col("estimate") >= 0.75 * min_share * col("total"))
    )


def follower_quantiles(posts: DataFrame) -> DataFrame:
    """Return (dataset_id, authors, p50, p90, p99) for the authors' last known follower counts."""
    quantiles = percentile_approx(
        "count", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        follower_counts(posts)
        .filter("count IS NOT NULL")
        .groupBy("dataset_id")
        .agg(
            count("*").alias("authors"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
