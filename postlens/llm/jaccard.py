"""A self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives are bucketed by MinHash LSH band. Large buckets are split into bounded-size
   tiles, and each pair is assigned only to its first matching band.
3. Each tile prunes its candidate pairs by comparing signatures.
4. Shingles are joined only to members that still have a candidate, and those pairs are verified.

Candidate pairs are generated in bounded batches and never leave their task. Buckets are not capped.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    posexplode,
    substring,
    xxhash64,
    zeroifnull,
)

from postlens.llm.batches import (
    Batches,
    split_by_weight,
    group_bounds,
    map_in_blocks,
    map_task,
    pack_arrays,
    concat_ranges,
    unpack_arrays,
    rebatch_by_group,
)
from postlens.llm.corpus import deduplicate_by_id, select_texts
from postlens.llm.minhash import SIGNATURE_DTYPE, MinHashTest, overlaps, shingle_sets
from postlens.llm.words import split_words, to_utf8_bytes
from postlens.operators.components import connected_components
from postlens.scale.limits import TILE_ROWS, task_count
from postlens.scale.scratch import materialize
from postlens.scale.shards import component_roots
from postlens.scale.skew import broadcast_if_small, replicate_across_tiles, salted_join

_BUCKET_KEYS = ["band", "bucket"]
_TILE_KEYS = ["bucket", "band", "tile_row", "tile_column"]
_SHINGLES_PER_SIDE = 2**20
_PAIRS_PER_BATCH = 2**17

# Builds output columns from a tile's members, its verified pairs and their similarities.
_PairReporter = Callable[
    [pa.RecordBatch, np.ndarray, np.ndarray], dict[str, np.ndarray]
]


class JaccardJoin:
    """Links (doc_id, text) documents whose Jaccard similarity is at least `threshold`.

    A shingle is `shingle_words` consecutive words, split on ASCII whitespace without normalization.
    Every link is verified, so there are no false positives. The false negative rate is on the order
    of `tolerance` at the threshold, and far lower for more similar pairs.

    A shorter text forms a single shingle. Null, empty and blank texts have none and never match.
    Rows with a null id are dropped and the rest are deduplicated by id (see `deduplicate_by_id`).
    The constructor materializes the signatures so that `classes` and `pairs` can reuse them.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.8,
        shingle_words: int = 5,
        tolerance: float = 1e-8,
    ):
        self._test = MinHashTest(threshold, tolerance)
        self._shingle_words = shingle_words
        self._texts = deduplicate_by_id(select_texts(docs))
        self._signed = materialize(
            _compute_signatures(self._texts, self._test, shingle_words)
        )
        self._members = materialize(_with_representative(self._signed))

    def classes(self) -> DataFrame:
        """Return (doc_id, class_id, n_links, representative) for each document.

        `class_id` is the smallest id in the connected component, and `n_links` counts directly
        linked documents. `representative` is the smallest id with the same shingle set.
        """
        tile_links = materialize(
            self._verify(_summarise_links, "a BIGINT, b BIGINT, links BIGINT")
        )
        link_counts = (
            tile_links.groupBy("a").agg(F.sum("links")).toDF("representative", "links")
        )
        edges = (
            tile_links.filter("a != b").selectExpr("0 AS graph", "a", "b").distinct()
        )
        components = connected_components(edges, ["graph"])
        component_labels = components.selectExpr("node AS representative", "component")
        linked = materialize(link_counts.join(component_labels, "representative"))
        joined = salted_join(
            self._members, linked, ["representative"], "left", spread=["doc_id"]
        )
        return joined.select(
            "doc_id",
            coalesce("component", "representative").alias("class_id"),
            (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
            "representative",
        )

    def pairs(self) -> DataFrame:
        """Return (doc_a, doc_b, jaccard) for each link between representatives, smaller id first."""
        return self._verify(_list_pairs, "doc_a BIGINT, doc_b BIGINT, jaccard DOUBLE")

    def _verify(self, reporter: _PairReporter, columns: str) -> DataFrame:
        minhash = self._test

        def verify_tiles(batches: Batches) -> Iterator[dict]:
            for batch in rebatch_by_group(batches, _TILE_KEYS):
                tiles = (
                    batch[start:end]
                    for start, end in pairwise(group_bounds(batch, _TILE_KEYS))
                )
                results = [
                    reporter(tile, *_verify_candidates(tile, minhash)) for tile in tiles
                ]
                yield {
                    name: np.concatenate([result[name] for result in results])
                    for name in results[0]
                }

        representatives = self._members.filter("doc_id = representative").select(
            "doc_id", "copies"
        )
        signatures = (
            self._signed.filter("size > 0")
            .drop("fingerprint")
            .join(representatives, "doc_id")
        )
        candidates = materialize(
            _filter_members_with_candidates(
                _assign_tiles(materialize(signatures), minhash), minhash
            )
        )
        candidate_ids = broadcast_if_small(candidates.select("doc_id").distinct())
        shingles = _compute_shingles(
            self._texts.join(candidate_ids, "doc_id", "left_semi"), self._shingle_words
        )
        return map_task(
            _range_partition_by_tile(candidates.join(shingles, "doc_id")),
            verify_tiles,
            columns,
        )


def _compute_signatures(
    texts: DataFrame, minhash: MinHashTest, shingle_words: int
) -> DataFrame:
    def hash_block(block: pa.RecordBatch) -> dict:
        shingles, bounds = shingle_sets(
            split_words(to_utf8_bytes(block["text"])), shingle_words
        )
        return {
            "doc_id": block["doc_id"],
            "size": np.diff(bounds),
            "fingerprint": list(
                map(xxhash.xxh3_128_digest, np.split(shingles, bounds[1:-1]))
            ),
            "signature": list(map(bytes, minhash.signatures(shingles, bounds))),
        }

    return map_in_blocks(
        texts,
        hash_block,
        "doc_id BIGINT, size INT, fingerprint BINARY, signature BINARY",
    )


def _compute_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_block(block: pa.RecordBatch) -> dict:
        shingles_and_bounds = shingle_sets(
            split_words(to_utf8_bytes(block["text"])), shingle_words
        )
        return {
            "doc_id": block["doc_id"],
            "shingles": pack_arrays(*shingles_and_bounds),
        }

    return map_in_blocks(texts, shingle_block, "doc_id BIGINT, shingles BINARY")


def _with_representative(signatures: DataFrame) -> DataFrame:
    """Return (doc_id, representative, copies); `copies` counts documents with the same shingles."""
    groups = signatures.filter("size > 0").groupBy("fingerprint")
    groups = groups.agg(F.min("doc_id").alias("least"), count("*").alias("members"))
    duplicate_groups = materialize(groups.filter("members > 1"))
    return salted_join(
        signatures, duplicate_groups, ["fingerprint"], "left", spread=["doc_id"]
    ).select(
        "doc_id",
        coalesce("least", "doc_id").alias("representative"),
        coalesce("members", lit(1)).alias("copies"),
    )


def _assign_tiles(signatures: DataFrame, minhash: MinHashTest) -> DataFrame:
    """Replicate each row across its tiles in every LSH bucket it shares with another row.

    A bucket's members are split into groups called sides, and a tile is a pair of sides.
    """
    band_bytes = minhash.band_values * SIGNATURE_DTYPE.itemsize
    band_keys = [
        xxhash64(substring("signature", n * band_bytes + 1, band_bytes))
        for n in range(minhash.bands)
    ]
    entries = signatures.select(
        "doc_id", "size", posexplode(array(*band_keys)).alias(*_BUCKET_KEYS)
    )
    load_factor = greatest(
        count("*") / TILE_ROWS.of(signatures), F.sum("size") / _SHINGLES_PER_SIDE
    )
    buckets = entries.groupBy(*_BUCKET_KEYS).agg(
        count("*").alias("members"), ceil(load_factor).alias("sides")
    )
    shared_buckets = materialize(buckets.filter("members > 1").drop("members"))
    members = salted_join(
        entries.drop("size"), shared_buckets, ["bucket", "band"], spread=["doc_id"]
    )
    return replicate_across_tiles(members, "doc_id").join(signatures, "doc_id")


def _range_partition_by_tile(members: DataFrame) -> DataFrame:
    """Range-partition and sort by tile, balancing rows across tasks despite skewed tile sizes."""
    partitioned = members.repartitionByRange(
        task_count(members.sparkSession), *_TILE_KEYS
    )
    return partitioned.sortWithinPartitions(*_TILE_KEYS, "side", "doc_id")


def _filter_members_with_candidates(
    members: DataFrame, minhash: MinHashTest
) -> DataFrame:
    def filter_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, _TILE_KEYS):
            has_candidate = np.zeros(len(batch), bool)
            for pairs in _generate_candidate_pairs(batch, minhash):
                has_candidate[pairs] = True
            yield batch.filter(has_candidate)

    return _range_partition_by_tile(members).mapInArrow(
        filter_partition, members.schema
    )


def _generate_candidate_pairs(
    tiles: pa.RecordBatch, minhash: MinHashTest
) -> Iterator[np.ndarray]:
    """Yield the row index pairs that are assigned to these tiles and remain after pruning."""

    def get_group_ends(keys: list[str]) -> np.ndarray:
        bounds = group_bounds(tiles, keys)
        return np.repeat(bounds[1:], np.diff(bounds))

    row_indices = np.arange(len(tiles))
    is_diagonal = tiles["tile_row"].to_numpy() == tiles["tile_column"].to_numpy()
    first_candidate = np.where(
        is_diagonal, row_indices + 1, get_group_ends([*_TILE_KEYS, "side"])
    )
    pair_counts = get_group_ends(_TILE_KEYS) - first_candidate
    size = tiles["size"].to_numpy()
    band = tiles["band"].to_numpy()
    signatures = unpack_arrays(tiles["signature"], SIGNATURE_DTYPE)[0].reshape(
        len(tiles), -1
    )
    band_keys = minhash.band_keys(signatures)

    for chunk in split_by_weight(pair_counts, _PAIRS_PER_BATCH):
        a = np.repeat(row_indices[chunk], pair_counts[chunk])
        b = concat_ranges(first_candidate[chunk], pair_counts[chunk])
        mask = (
            np.minimum(size[a], size[b]) / np.maximum(size[a], size[b])
            >= minhash.threshold
        )
        for earlier_band, keys in enumerate(band_keys[: band[chunk].max()]):
            a, b = a[mask], b[mask]
            mask = (keys[a] != keys[b]) | (band[a] <= earlier_band)
        yield minhash.prune(signatures, np.array([a[mask], b[mask]]))


def _verify_candidates(
    tile: pa.RecordBatch, minhash: MinHashTest
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tile's pairs whose exact similarity meets the threshold, and their similarities."""
    pairs = np.hstack(list(_generate_candidate_pairs(tile, minhash)))
    intersection_sizes = overlaps(*unpack_arrays(tile["shingles"], np.uint64), *pairs)
    similarity = intersection_sizes / (
        tile["size"].to_numpy()[pairs].sum(axis=0) - intersection_sizes
    )
    is_match = similarity >= minhash.threshold
    return pairs[:, is_match], similarity[is_match]


def _list_pairs(
    tile: pa.RecordBatch, pairs: np.ndarray, similarity: np.ndarray
) -> dict:
    ids = tile["doc_id"].to_numpy()[pairs]
    return {"doc_a": ids.min(axis=0), "doc_b": ids.max(axis=0), "jaccard": similarity}


def _summarise_links(
    tile: pa.RecordBatch, pairs: np.ndarray, _similarity: np.ndarray
) -> dict:
    """Return one row per linked member `a`, with its link count and tile-local component root `b`."""
    ids = tile["doc_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(
        pairs.ravel(), copies[pairs[::-1]].ravel(), len(ids)
    ).astype(np.int64)
    roots = component_roots(len(ids), *pairs)
    return {
        "a": ids[link_counts > 0],
        "b": ids[roots[link_counts > 0]],
        "links": link_counts[link_counts > 0],
    }
