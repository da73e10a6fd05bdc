"""Skew handling for joins and aggregations: salt hot keys to distribute them across tasks.

Adaptive query execution splits a skewed join only if neither side is an aggregate and no later
step reuses its partitioning, and it cannot detect skew in a join's output. A single dataset, tag
or image may account for a large share of all rows, so these helpers count rows per key and salt
the hot keys explicitly. Salts are deterministic hashes, so a retried task gets the same rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from postlens.scale.limits import SHARD_ROWS, TILE_ROWS, is_small, task_count
from postlens.scale.scratch import materialize

MAX_BROADCAST_KEYS = 10_000
MAX_BROADCAST_BYTES = 64 * 2**20


def can_broadcast(df: DataFrame) -> bool:
    """Check that a stored table is small both on disk and uncompressed, as repeats compress well."""
    raw_size = expr("coalesce(sum(octet_length(string(struct(*)))), 0)")
    return (
        is_small(df) and df.coalesce(1).agg(raw_size).first()[0] <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize `df` and add a broadcast hint if its measured size is within the limit."""
    materialized_df = materialize(df)
    return (
        broadcast(materialized_df)
        if can_broadcast(materialized_df)
        else materialized_df
    )


def _evaluate_hot_keys(hot_keys: DataFrame) -> DataFrame | None:
    """Eagerly evaluate `hot_keys`, adding a broadcast hint if small. Return None if empty."""
    head = hot_keys.limit(MAX_BROADCAST_KEYS + 1).toArrow()
    if head.num_rows == 0:
        return None
    if head.num_rows > MAX_BROADCAST_KEYS:
        return materialize(hot_keys)
    return broadcast(hot_keys.sparkSession.createDataFrame(head, hot_keys.schema))


def find_keys_over_limit(
    df: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame | None:
    """Return keys with over `limit` rows and the `shards` each needs, or None if there are none."""
    shard_counts = df.groupBy(*keys).agg(ceil(count("*") / limit).alias("shards"))
    return _evaluate_hot_keys(shard_counts.filter("shards > 1"))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return keys over the per-task row limit, or None if there are none or `df` is small."""
    return None if is_small(df) else find_keys_over_limit(df, keys, SHARD_ROWS.of(df))


def force_repartition(
    df: DataFrame, columns: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Force a shuffle by `columns` to parallelize a step with a high per-row cost.

    Spark optimizes away a repartition that matches the previous one and may then coalesce the
    partitions. Partitioning by a hash of the columns prevents that.
    """
    return df.repartition(
        num_partitions or task_count(df.sparkSession), xxhash64(*columns)
    )


def _hash_salt(num_salts_col: str, spread: Sequence[str]) -> Column:
    return pmod(xxhash64(*spread), coalesce(num_salts_col, lit(1)))


def _explode_salts(num_salts_col: str) -> Column:
    return explode(sequence(lit(0), coalesce(num_salts_col, lit(1)) - 1))


def with_shard(
    df: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame | None,
    spread: Sequence[str],
) -> DataFrame:
    """Add the salt column `shard`: a hash of the `spread` columns for hot keys, otherwise 0."""
    if hot_keys is None:
        return df.withColumn("shard", lit(0))
    joined_df = df.join(hot_keys, list(keys), "left")
    return joined_df.withColumn("shard", _hash_salt("shards", spread)).drop("shards")


def replicate_across_shards(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame | None
) -> DataFrame:
    """Add the salt column `shard`, replicating each hot key's rows once per shard."""
    if hot_keys is None:
        return df.withColumn("shard", lit(0))
    joined_df = df.join(hot_keys, list(keys), "left")
    return joined_df.withColumn("shard", _explode_salts("shards")).drop("shards")


def get_salt_columns(df: DataFrame) -> list[str]:
    """Return the columns to salt by: `seq` if present, otherwise all non-binary columns."""
    if "seq" in df.columns:
        return ["seq"]
    return [name for name, dtype in df.dtypes if dtype != "binary"]


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread: Sequence[str],
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key, salting hot keys by `spread`.

    `spread` lists columns of `df` that vary within a key. `how` must be inner or a left join type.
    """
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df.join(lookup_df, list(keys), how)
    left = with_shard(df, keys, hot_keys, spread)
    right = replicate_across_shards(lookup_df, keys, hot_keys)
    return left.join(right, [*keys, "shard"], how).drop("shard")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread: Sequence[str],
) -> DataFrame:
    """Use a broadcast join if the measured size of `lookup_df` allows, otherwise `salted_join`.

    A small `df` cannot overload a task, so in that case Spark chooses the join strategy.
    """
    if is_small(df):
        return df.join(lookup_df, list(keys), how)
    lookup_df = materialize(lookup_df)
    if can_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how, spread=spread)


def pair_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join on keys that may be skewed on both sides.

    If the measured size of `right` allows, broadcast it and repartition `left` evenly.
    Otherwise, fall back to `tiled_join`.
    """
    right = materialize(right)
    if can_broadcast(right):
        return force_repartition(left, left.columns).join(broadcast(right), list(keys))
    return tiled_join(left, right, keys)


def _repartitioned_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join with a fixed partition count, for joins whose output exceeds their input."""
    num_partitions = task_count(left.sparkSession)
    right = right.repartition(num_partitions, *keys).hint("merge")
    return left.repartition(num_partitions, *keys).join(right, list(keys))


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join, salting both sides to split each hot key into a grid of separately keyed tiles.

    Both sides are read twice, so materialize them first if they are expensive to compute.
    """
    tile_size = TILE_ROWS.of(left)
    tagged_keys = left.select(*keys, lit(True).alias("is_left")).union(
        right.select(*keys, lit(False))
    )
    grid_sizes = tagged_keys.groupBy(*keys).agg(
        ceil(count_if("is_left") / tile_size).alias("tile_rows"),
        ceil(count_if(~col("is_left")) / tile_size).alias("tile_columns"),
    )
    hot_keys = _evaluate_hot_keys(grid_sizes.filter("tile_rows * tile_columns > 1"))
    if hot_keys is None:
        return _repartitioned_join(left, right, keys)

    def assign_tiles(
        df: DataFrame, salted_axis: str, replicated_axis: str
    ) -> DataFrame:
        return df.join(hot_keys, list(keys), "left").select(
            *df.columns,
            _hash_salt(f"{salted_axis}s", df.columns).alias(salted_axis),
            _explode_salts(f"{replicated_axis}s").alias(replicated_axis),
        )

    left = assign_tiles(left, "tile_row", "tile_column")
    right = assign_tiles(right, "tile_column", "tile_row")
    joined_df = _repartitioned_join(left, right, [*keys, "tile_row", "tile_column"])
    return joined_df.drop("tile_row", "tile_column")


def tiled_self_join(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    match: Column,
    hot_keys: DataFrame | None,
) -> DataFrame:
    """Self-join on `keys` and the symmetric condition `match`, suffixing columns `_a` and `_b`.

    Each pair is returned once, so only a triangle of the `tiled_join` grid is needed. Column
    `name` uniquely identifies rows within a key, and its values alone determine which row is
    `_a`. `hot_keys` is the result of `find_keys_over_limit` with the tile size as the limit.
    """

    def hash32(column: str) -> Column:
        return shiftrightunsigned(xxhash64(column), 32)

    left = with_suffix(df, keys, "_a")
    right = with_suffix(df, keys, "_b")
    id_a, id_b = f"{name}_a", f"{name}_b"
    is_ordered = (hash32(id_a) > hash32(id_b)) | (
        (hash32(id_a) == hash32(id_b)) & (col(id_a) > col(id_b))
    )
    if hot_keys is None:
        return _repartitioned_join(left, right, keys).filter(match & is_ordered)

    grid_size = coalesce("shards", lit(1))
    row = shiftright(hash32(id_a) * grid_size, 32)
    column = shiftright(hash32(id_b) * grid_size, 32)
    left_salts = {"tile_row": row, "tile_column": explode(sequence(lit(0), row))}
    right_salts = {
        "tile_column": column,
        "tile_row": explode(sequence(column, grid_size - 1)),
    }
    left = (
        left.join(hot_keys, list(keys), "left").withColumns(left_salts).drop("shards")
    )
    right = (
        right.join(hot_keys, list(keys), "left").withColumns(right_salts).drop("shards")
    )
    return (
        _repartitioned_join(left, right, [*keys, *left_salts])
        .filter(match & is_ordered)
        .drop(*left_salts)
    )


def replicate_across_tiles(df: DataFrame, name: str) -> DataFrame:
    """Replicate rows so each pair in a group is compared in exactly one (tile_row, tile_column).

    Column `sides` holds the number of buckets in the row's group, and a hash of `name` assigns
    the row's bucket, `side`. A tile pairs two buckets, or one bucket with itself.
    """
    other_bucket = explode(sequence(lit(0), col("sides") - 1))
    replicated_df = df.withColumns(
        {"side": _hash_salt("sides", [name]), "other": other_bucket}
    )
    tile_keys = {
        "tile_row": least("side", "other"),
        "tile_column": greatest("side", "other"),
    }
    return replicated_df.withColumns(tile_keys).drop("sides", "other")


def with_suffix(df: DataFrame, keys: Sequence[str], suffix: str) -> DataFrame:
    """Append `suffix` to every non-key column to disambiguate the sides of a self-join."""
    return df.toDF(*(name if name in keys else name + suffix for name in df.columns))
