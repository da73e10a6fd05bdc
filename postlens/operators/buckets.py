"""Find matching image signatures without an all-pairs comparison.

A signature is a row (scope, name, ahash, dhash, phash, ...). Signatures in different scopes never
match. Large scopes are bucketed by bit masks (`functions.masks`), and buckets that are still
large are compared with a tiled join.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    lit,
    log2,
    min_by,
    xxhash64,
)

from postlens.functions.masks import select_optimal_masks
from postlens.functions.perceptual import HASHES, hash_distance
from postlens.scale import skew
from postlens.scale.limits import TILE_ROWS
from postlens.scale.scratch import materialize

# Two images match if the total Hamming distance of their three hashes is at most this value.
MATCH_DISTANCE = 40

# The bucket comes first because Spark sorts fastest when the leading key has high cardinality.
_BUCKET_KEY = ["bucket", "scope"]
# Buckets above this size may contain many near-duplicates.
_DENSE_BUCKET_SIZE = 64


@dataclass(frozen=True)
class MatchConfig:
    """Distance threshold and target recall for image matching.

    With `recall` 1, every match is found. A lower value is the probability of finding a match at
    exactly `max_distance`, and `seed` determines which are missed. There are no false positives.
    """

    max_distance: int = MATCH_DISTANCE
    recall: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.max_distance < 0 or not 0 < self.recall <= 1:
            raise ValueError(f"need max_distance >= 0 and 0 < recall <= 1, got {self}")

    def holds(self) -> Column:
        """Return a predicate that is true when a row's `_a` and `_b` images match."""
        return hash_distance() <= self.max_distance


EXACT_MATCH_CONFIG = MatchConfig()


class Buckets:
    """Signatures bucketed so that matching pairs share at least one bucket.

    `members` has one row per (signature, bucket) assignment.
    """

    def __init__(self, signatures: DataFrame, config: MatchConfig):
        self._matching = config
        self._tile = TILE_ROWS.of(signatures)
        self._large_scopes = skew.find_keys_over_limit(
            signatures, ["scope"], self._tile
        )
        self._is_direct = self._large_scopes is None and config.recall == 1
        self.members = self._assign(signatures)
        self._crowds = None if self._is_direct else self._count_crowds()

    def _assign(self, signatures: DataFrame) -> DataFrame:
        """Assign buckets using masks chosen by scope size, rounded up to a power-of-two tile count."""
        if self._is_direct:
            return signatures.withColumn("bucket", lit(0))
        size_classes, with_size_class = {0}, signatures.withColumn("size_class", lit(0))
        if (large_scopes := self._large_scopes) is not None:
            size_class = ceil(log2(coalesce("shards", lit(1)))).alias("size_class")
            size_classes |= {
                row.size_class
                for row in large_scopes.select(size_class).distinct().collect()
            }
            with_shard_counts = signatures.join(large_scopes, "scope", "left")
            with_size_class = with_shard_counts.select(*signatures.columns, size_class)

        masks = pa.concat_tables(self._masks_for(size) for size in sorted(size_classes))
        replicated = skew.force_repartition(
            materialize(with_size_class), ["scope", "name"]
        ).join(broadcast(signatures.sparkSession.createDataFrame(masks)), "size_class")
        masked_hashes = [col(name).bitwiseAND(col(f"{name}_mask")) for name in HASHES]
        bucket = xxhash64("scope", "mask", *masked_hashes).alias("bucket")
        return replicated.select(*signatures.columns, bucket)

    def _masks_for(self, size_class: int) -> pa.Table:
        config = self._matching
        masks = select_optimal_masks(
            self._tile << size_class, config.max_distance, config.recall, config.seed
        )
        id_columns = {
            "size_class": [size_class] * len(masks),
            "mask": range(len(masks)),
        }
        return pa.table(
            id_columns
            | {f"{name}_mask": values for name, values in zip(HASHES, masks.T)}
        )

    def _count_crowds(self) -> DataFrame | None:
        """Return each dense bucket's size and the hashes of its pivot, a pseudo-random member."""
        pivot_hashes = [
            min_by(name, xxhash64(*HASHES)).alias(f"drawn_{name}") for name in HASHES
        ]
        bucket_stats = self.members.groupBy(*_BUCKET_KEY).agg(
            count("*").alias("size"), *pivot_hashes
        )
        dense_buckets = materialize(
            bucket_stats.filter(col("size") > min(_DENSE_BUCKET_SIZE, self._tile))
        )
        return (
            None if dense_buckets.isEmpty() else skew.broadcast_if_small(dense_buckets)
        )

    def matches(self, probes: DataFrame, members: DataFrame) -> DataFrame:
        """Join `probes` (`_a`) to matching `members` (`_b`), once per shared bucket."""
        join = skew.pair_join if self._large_scopes is None else skew.tiled_join
        return (
            join(*_suffix_join_sides(probes, members), _BUCKET_KEY)
            .filter(self._matching.holds())
            .drop("bucket")
        )

    def pairs_among(self, members: DataFrame, crowded: bool) -> DataFrame:
        """Self-join `members` into matching (`_a`, `_b`) pairs, once per shared bucket."""
        hot_keys = (
            skew.find_keys_over_limit(members, _BUCKET_KEY, self._tile)
            if crowded
            else None
        )
        pairs = skew.tiled_self_join(
            members, _BUCKET_KEY, "name", self._matching.holds(), hot_keys
        )
        return pairs.drop("bucket")

    def pairs(self) -> DataFrame:
        """Return all matching signature pairs, deduplicated and excluding self-matches."""
        pairs = self.pairs_among(self.in_small_buckets(), crowded=False)
        if (dense_members := self.in_crowds()) is not None:
            pairs = pairs.unionByName(
                self.pairs_among(dense_members.drop("is_near"), crowded=True)
            )
        return pairs if self._is_direct else pairs.distinct()

    def in_small_buckets(self) -> DataFrame:
        """Return the `members` of non-dense buckets, which need no tiling."""
        if self._crowds is None:
            return self.members
        return self.members.join(self._crowds, _BUCKET_KEY, "left_anti")

    def in_crowds(self) -> DataFrame | None:
        """Materialize the `members` of dense buckets; `is_near` flags those matching the pivot."""
        if self._crowds is None:
            return None
        distances = (
            bit_count(col(name).bitwiseXOR(col(f"drawn_{name}"))) for name in HASHES
        )
        is_near = (sum(distances) <= self._matching.max_distance).alias("is_near")
        with_pivot = self.members.join(self._crowds, _BUCKET_KEY)
        return materialize(with_pivot.select(*self.members.columns, is_near))

    @staticmethod
    def links_within(members: DataFrame) -> DataFrame:
        """Return (scope, name, first), linking each member to the smallest name in its bucket."""
        min_names = members.groupBy(*_BUCKET_KEY).agg(F.min("name").alias("first"))
        linked = skew.lookup_join(members, min_names, _BUCKET_KEY, spread=["name"])
        return linked.select("scope", "name", "first")


def _suffix_join_sides(
    left: DataFrame, right: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return skew.with_suffix(left, _BUCKET_KEY, "_a"), skew.with_suffix(
        right, _BUCKET_KEY, "_b"
    )
