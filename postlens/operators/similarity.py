"""Near-duplicate image detection: matching pairs, clusters and distance threshold sweeps.

All operators take `images` with the columns (scope, name, ahash, dhash, phash). Names are unique
within a scope, such as a dataset, and images in different scopes never match.

Images with identical hashes are first deduplicated into a single *signature*.
Only signatures are compared, and only within the `Buckets` that they share.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, greatest, least

from postlens.functions.perceptual import HASHES, hamming_distance, hash_distance
from postlens.operators.buckets import EXACT_MATCH_CONFIG, Buckets, MatchConfig
from postlens.operators.components import connected_components
from postlens.scale.limits import TILE_ROWS, task_count
from postlens.scale.scratch import materialize, materialize_if_large
from postlens.scale.skew import replicate_across_tiles, lookup_join, pair_join

SWEEP_THRESHOLDS = (0, 10, 20, 30, 40, 50, 60)

_TILE_AXES = ("tile_row", "tile_column")
# Vectorized comparison is far faster than a join, so sweep tiles are this many times longer per side.
_SWEEP_TILES = 16
_ROWS_PER_BATCH = 32


def signatures(images: DataFrame) -> DataFrame:
    """Deduplicate images by scope and hashes, keeping the smallest `name` and a `copies` count."""
    return materialize(
        images.groupBy("scope", *HASHES).agg(
            F.min("name").alias("name"), count("*").alias("copies")
        )
    )


def signature_pairs(
    image_signatures: DataFrame, config: MatchConfig = EXACT_MATCH_CONFIG
) -> DataFrame:
    """Return each matching pair of distinct signatures once, as `_a` and `_b` with `distance`."""
    return (
        Buckets(image_signatures, config)
        .pairs()
        .withColumn("distance", hash_distance())
    )


def image_pairs(
    images: DataFrame, config: MatchConfig = EXACT_MATCH_CONFIG
) -> DataFrame:
    """Return (scope, name_a, name_b, d_ahash, d_dhash, d_phash, distance) for all matching images.

    The result includes every pair of duplicates, so it grows quadratically with the number of
    copies. Use `image_clusters` if only cluster membership is needed.
    """
    images = materialize(images)
    image_signatures = signatures(images)
    hash_columns = [f"{name}{suffix}" for suffix in ("_a", "_b") for name in HASHES]
    self_pairs = image_signatures.filter("copies > 1").select("scope", *HASHES, *HASHES)
    pairs = (
        signature_pairs(image_signatures, config)
        .select("scope", *hash_columns)
        .union(self_pairs)
    )
    for suffix in ("_a", "_b"):
        join_keys = {name: col(name + suffix) for name in HASHES}
        keyed_pairs = materialize_if_large(pairs).withColumns(join_keys)
        pairs = pair_join(keyed_pairs, images, ["scope", *HASHES]).drop(*HASHES)
        pairs = pairs.withColumnRenamed("name", f"name{suffix}")
    return pairs.filter((hash_distance() > 0) | expr("name_a > name_b")).select(
        "scope",
        greatest("name_a", "name_b").alias("name_a"),
        least("name_a", "name_b").alias("name_b"),
        *(hamming_distance(name).alias(f"d_{name}") for name in HASHES),
        hash_distance().alias("distance"),
    )


def image_clusters(
    images: DataFrame,
    config: MatchConfig = EXACT_MATCH_CONFIG,
    known: DataFrame | None = None,
) -> DataFrame:
    """Return (scope, name, cluster_id, cluster_size) for each image that matches another.

    A cluster is a connected component of the match graph, identified by its smallest name. `known`
    holds (scope, name, cluster_id) for images that have already been compared with each other,
    with a null `cluster_id` for unmatched ones. Known images are only compared with new images.
    """
    images = materialize(images)
    edges = (
        reduce(DataFrame.union, _spanning_edges(images, config, known))
        .toDF("scope", "a", "b")
        .filter("a != b")
        .selectExpr("scope", "least(a, b) AS a", "greatest(a, b) AS b")
    )
    return connected_components(edges.distinct(), ["scope"]).selectExpr(
        "scope", "node AS name", "component AS cluster_id", "size AS cluster_size"
    )


def _spanning_edges(
    images: DataFrame, config: MatchConfig, known: DataFrame | None
) -> Iterator[DataFrame]:
    """Yield DataFrames of edges (a scope and two names) sufficient to connect each cluster.

    Exact duplicates link to their signature. In a hot bucket of near-duplicates, members that match
    a sampled pivot are connected through it and need no pairwise comparison with each other.
    """
    image_signatures = signatures(images)
    duplicated_signatures = image_signatures.filter("copies > 1").select(
        "scope", *HASHES, col("name").alias("first")
    )
    duplicates = lookup_join(
        images, duplicated_signatures, ["scope", *HASHES], spread=["name"]
    )
    yield duplicates.select("scope", "name", "first")
    if known is not None:
        yield known.select("scope", "name", "cluster_id")

    buckets = Buckets(image_signatures, config)

    def find_edges_between(probes: DataFrame, members: DataFrame) -> DataFrame:
        if known is not None:
            probes = probes.join(known, ["scope", "name"], "left_anti")
        return buckets.matches(probes, members).select("scope", "name_a", "name_b")

    def find_edges_within(members: DataFrame, is_hot: bool) -> DataFrame:
        if known is not None:
            return find_edges_between(members, members)
        return buckets.pairs_among(members, is_hot).select("scope", "name_a", "name_b")

    yield find_edges_within(buckets.in_small_buckets(), is_hot=False)
    if (hot_members := buckets.in_crowds()) is None:
        return
    near_pivot = hot_members.filter("is_near")
    outliers = hot_members.filter("NOT is_near")
    yield buckets.links_within(near_pivot)
    yield find_edges_within(outliers, is_hot=True)
    yield find_edges_between(outliers, near_pivot)
    if known is not None:
        # Known outliers are excluded as probes, so new members near the pivot must probe for them.
        yield find_edges_between(near_pivot, outliers)


def threshold_sweep(
    images: DataFrame, thresholds: Sequence[int] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Return match counts per threshold as (scope, threshold, images, pairs, matched_files).

    At 60 of 192 bits no exact index prunes many pairs, so all signatures in a scope are compared
    tile by tile. Each tile returns only match counts per signature; pairs are never emitted as rows.
    """
    thresholds = sorted(set(thresholds))
    image_signatures = signatures(images)
    grid_size = ceil(count("*") / (_SWEEP_TILES * TILE_ROWS.of(images))).alias("sides")
    with_grid_size = lookup_join(
        image_signatures,
        image_signatures.groupBy("scope").agg(grid_size),
        ["scope"],
        spread=["name"],
    )
    tile_keys = ["scope", *_TILE_AXES]
    schema = image_signatures.select("scope", "name", "copies").schema.toNullable()
    return (
        replicate_across_tiles(with_grid_size, "name")
        .repartition(task_count(images.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda tile: _count_tile_matches(tile, thresholds),
            schema.add("threshold", "integer").add("partners", "long"),
        )
        .groupBy("scope", "name", "copies", "threshold")
        .agg(expr("sum(partners) - 1 AS partners"))
        .groupBy("scope", "threshold")
        .agg(
            F.sum("copies").alias("images"),
            expr("sum(copies * partners) DIV 2 AS pairs"),
            expr("sum(IF(partners > 0, copies, 0)) AS matched_files"),
        )
    )


def _count_tile_matches(tile: pa.Table, thresholds: Sequence[int]) -> pa.Table:
    """Count the tile's matching images per signature and threshold, including self-matches."""
    side = tile["side"].to_numpy()
    copies = tile["copies"].to_numpy()
    left, right = (np.flatnonzero(side == tile[axis].to_numpy()) for axis in _TILE_AXES)
    hash_arrays = [tile[name].to_numpy().view(np.uint64) for name in HASHES]
    match_counts = np.zeros((len(thresholds), len(tile)), np.int64)
    for batch in np.array_split(left, len(left) // _ROWS_PER_BATCH + 1):
        distances = sum(
            np.bitwise_count(hashes[batch, None] ^ hashes[right])
            for hashes in hash_arrays
        )
        a, b = np.nonzero(distances <= thresholds[-1])
        threshold_idx = np.searchsorted(thresholds, distances[a, b])
        a, b = batch[a], right[b]
        np.add.at(match_counts, (threshold_idx, a), copies[b])
        np.add.at(match_counts, (threshold_idx, b), copies[a] * (side[a] != side[b]))
    match_counts = match_counts.cumsum(axis=0)
    threshold_idx, row_idx = np.nonzero(match_counts)
    result = tile.select(["scope", "name", "copies"]).take(row_idx)
    result = result.append_column(
        "threshold", [np.array(thresholds, np.int32)[threshold_idx]]
    )
    return result.append_column("partners", [match_counts[threshold_idx, row_idx]])
