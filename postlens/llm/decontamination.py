"""Detect benchmark contamination in training documents, including edited copies.

Word n-grams of benchmark items serve as seeds. Documents are joined to items on these seeds, then
nearby passages are aligned with the item, as in Altschul et al., "Gapped BLAST and PSI-BLAST" (1997).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    col,
    collect_list,
    count,
    floor,
    get,
    greatest,
    least,
    lit,
    min_by,
    size,
    sort_array,
    struct,
)

from postlens.llm.alignment import MATCH, Alignment, align, score_upper_bound
from postlens.llm.batches import map_in_blocks, pack_arrays
from postlens.llm.corpus import deduplicate_by_id, select_texts
from postlens.llm.words import to_normalized_bytes, sequence_hashes, split_words
from postlens.scale.scratch import materialize
from postlens.scale.skew import broadcast_if_small, lookup_join

# Sizing for the bitset that filters out nearly all corpus n-grams before the join (32 MiB max).
_FILTER_BITS_PER_SEED = 1_024
_MAX_FILTER_BITS = 2**28
_BITMAP_BITS = 32_768


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for triggering an alignment and classifying it as contamination.

    A seed is `seed_words` words long. Two seeds of an item trigger an alignment if they are close
    enough to belong to the same one. Frequent seeds are kept, since contamination makes them frequent.

    An alignment scores 1 per matching word, minus 0.5 per edit. The contamination threshold is
    `min_share` of the item's length, with a floor of `min_words` (or the item's length, if
    shorter) and a cap of `sure_words`.
    """

    seed_words: int = 3
    min_share: float = 0.5
    min_words: int = 8
    sure_words: int = 13

    def words_needed(self, item_words: Column) -> Column:
        threshold = greatest(item_words * self.min_share, lit(self.min_words))
        return least(threshold, item_words, lit(self.sure_words))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return (doc_id, item_id, score, start, end) for each item (item_id, text) found in a document.

    Matching ignores case and punctuation. `score` is 1 for an exact copy, and [`start`, `end`) is
    the matched word range in the document.

    Texts that are null or shorter than a seed never match. In both inputs, rows with a null id
    are dropped and the rest are deduplicated by id (see `deduplicate_by_id`).
    """
    return _find_benchmark_matches(
        deduplicate_by_id(select_texts(docs)), benchmark, rule
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Summarize `find_contamination` per document as (doc_id, contaminated, n_items, item_id, score).

    `item_id` is the highest-scoring item, with ties broken by smallest id. Clean documents have a
    null `item_id` and a score of 0. If the benchmark is empty, all documents are clean.
    """
    texts = deduplicate_by_id(select_texts(docs))
    best_item = min_by("item_id", struct(-col("score"), "item_id"))
    matches_by_doc = _find_benchmark_matches(texts, benchmark, rule).groupBy("doc_id")
    summary = matches_by_doc.agg(count("*"), best_item, F.max("score"))
    summary = summary.toDF("doc_id", "n_items", "item_id", "score")
    flagged = (
        texts.select("doc_id")
        .join(summary, "doc_id", "left")
        .fillna(0, ["n_items", "score"])
    )
    return flagged.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", *summary.columns[1:]
    )


def _find_benchmark_matches(
    texts: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    items = deduplicate_by_id(
        select_texts(benchmark.selectExpr("item_id AS doc_id", "text"))
    )
    seeds = _ngrams(items, rule.seed_words).selectExpr("doc_id AS item_id", "seed")
    seeds = materialize(seeds.distinct())
    hits = materialize(_ngrams(texts, rule.seed_words, _build_seed_filter(seeds)))
    min_seeds = least(count("*").over(Window.partitionBy("item_id")), lit(2))

    seed_matches = (
        lookup_join(
            hits,
            seeds.withColumn("seeds_needed", min_seeds),
            ["seed"],
            spread=["doc_id"],
        )
        .groupBy("doc_id", "item_id", "seeds_needed")
        .agg(sort_array(collect_list(struct("place", "seed"))).alias("hits"))
        .filter(size("hits") >= col("seeds_needed"))
    )
    word_score = col("points") / MATCH
    item_words = col("item_words")
    min_points = (MATCH * rule.words_needed(item_words)).alias("points_needed")
    candidate = struct("item_id", "words", "reach", "places", min_points)
    candidates = (
        lookup_join(
            materialize(seed_matches),
            _tokenize_items(items),
            ["item_id"],
            spread=["doc_id"],
        )
        .withColumn("places", F.filter("hits", _starts_alignment)["place"])
        .filter(size("places") > 0)
        .groupBy("doc_id")
        .agg(collect_list(candidate).alias("candidates"))
    )
    return (
        _align_candidates(texts.join(broadcast_if_small(candidates), "doc_id"))
        .filter(word_score >= rule.words_needed(item_words))
        .select(
            "doc_id",
            "item_id",
            (word_score / item_words).alias("score"),
            "start",
            "end",
        )
    )


def _ngrams(
    texts: DataFrame, n: int, seed_filter: np.ndarray | None = None
) -> DataFrame:
    """Return (doc_id, seed, place) per word n-gram, optionally filtered by the `seed_filter` bitset."""
    match_all = np.array([0xFF], np.uint8)
    filter_bc = texts.sparkSession.sparkContext.broadcast(
        match_all if seed_filter is None else seed_filter
    )

    def hash_block(block: pa.RecordBatch) -> dict:
        words = split_words(to_normalized_bytes(block["text"]))
        doc_indices, ngram_starts = words.ngrams(n)
        seeds = sequence_hashes(words.hashes(), ngram_starts, n).view(np.int64)
        bit_index = seeds & (8 * len(filter_bc.value) - 1)
        matched = np.flatnonzero(
            (filter_bc.value[bit_index >> 3] >> (bit_index & 7)) & 1
        )
        doc_indices = doc_indices[matched]
        ngram_starts = ngram_starts[matched]
        return {
            "doc_id": block["doc_id"].take(doc_indices),
            "seed": seeds[matched],
            "place": ngram_starts - words.bounds[doc_indices],
        }

    return map_in_blocks(texts, hash_block, "doc_id BIGINT, seed BIGINT, place INT")


def _build_seed_filter(seeds: DataFrame) -> np.ndarray:
    """Build a seed bitset indexed by low hash bits, with no false negatives and few false positives."""
    target_bits = 1 << (seeds.count() * _FILTER_BITS_PER_SEED).bit_length()
    num_bits = min(max(target_bits, _BITMAP_BITS), _MAX_FILTER_BITS)
    bit_index = col("seed").bitwiseAND(num_bits - 1)
    bitmap = bitmap_construct_agg(bit_index % _BITMAP_BITS)
    bitmaps = np.zeros((num_bits // _BITMAP_BITS, _BITMAP_BITS // 8), np.uint8)
    for bucket, data in (
        seeds.groupBy(floor(bit_index / _BITMAP_BITS)).agg(bitmap).collect()
    ):
        bitmaps[bucket] = np.frombuffer(data, np.uint8)
    return bitmaps.ravel()


def _tokenize_items(items: DataFrame) -> DataFrame:
    """Return (item_id, words, item_words, reach). Past `reach`, gap penalties exceed any match score."""

    def hash_words(block: pa.RecordBatch) -> dict:
        words = split_words(to_normalized_bytes(block["text"]))
        hashes = pack_arrays(words.hashes(), words.bounds)
        return {
            "item_id": block["doc_id"],
            "words": hashes,
            "item_words": words.counts(),
        }

    hashed = map_in_blocks(
        items, hash_words, "item_id BIGINT, words BINARY, item_words BIGINT"
    )
    return hashed.withColumn("reach", (MATCH + 1) * col("item_words"))


def _starts_alignment(hit: Column, number: Column) -> Column:
    """Check whether the next hit is a different seed within `reach`, or one seed is enough.

    Proximity is required because a long text contains scattered seeds of most items.
    """
    next_hit = get("hits", number + 1)
    is_near = next_hit["place"] - hit["place"] <= col("reach")
    return (col("seeds_needed") == 1) | (is_near & (next_hit["seed"] != hit["seed"]))


def _align_candidates(texts: DataFrame) -> DataFrame:
    def align_block(block: pa.RecordBatch) -> list[dict]:
        words = split_words(to_normalized_bytes(block["text"]))
        documents = np.split(words.hashes(), words.bounds[1:-1])
        rows = []
        for row, document in zip(block.drop_columns("text").to_pylist(), documents):
            for candidate in row["candidates"]:
                item = np.frombuffer(candidate["words"], np.uint64)
                positions = candidate["places"]
                radius = candidate["reach"]
                best = _align_around(
                    item, document, positions, radius, candidate["points_needed"]
                )
                ids = {"doc_id": row["doc_id"], "item_id": candidate["item_id"]}
                rows.append({**ids, "item_words": len(item), **best._asdict()})
        return rows

    schema = (
        "doc_id BIGINT, item_id BIGINT, item_words INT, points INT, start INT, end INT"
    )
    return map_in_blocks(texts, align_block, schema)


def _align_around(
    item: np.ndarray,
    document: np.ndarray,
    positions: list[int],
    radius: int,
    min_points: float,
) -> Alignment:
    """Return the best alignment of `item` within `radius` words of the sorted `positions`.

    Ties go to the first. Passages that cannot score `min_points`, such as stock phrases, are skipped.
    """
    alignments = [Alignment(0, 0, 0)]
    for cluster in np.split(
        positions, np.flatnonzero(np.diff(positions) > 2 * radius) + 1
    ):
        offset = max(int(cluster[0]) - radius, 0)
        passage = document[offset : cluster[-1] + radius]
        if score_upper_bound(item, passage) >= min_points:
            points, start, end = align(item, passage)
            alignments.append(Alignment(points, offset + start, offset + end))
    return max(alignments, key=lambda alignment: alignment.points)
