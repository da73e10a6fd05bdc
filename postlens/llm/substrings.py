"""Exact substring deduplication: remove passages that already occur in an earlier document.

The first pass counts all windows in a count-min sketch. The second groups only the probable
duplicates and compares their actual words, so hash collisions never cause a removal.

The sketch keys each window by its anchor: the minimum hash of the shorter n-grams inside it
(Schleimer et al., "Winnowing", 2003). Identical windows share an anchor, so counts can only be
overestimated. Adjacent windows usually share one too, so a whole run takes a single update.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, struct

from postlens.llm.batches import (
    Batches,
    counts_to_bounds,
    map_in_blocks,
    map_task,
    concat_ranges,
    run_bounds,
    rebatch_by_group,
)
from postlens.llm.corpus import deduplicate_by_id, select_texts
from postlens.llm.count_min import filter_probable_duplicates
from postlens.llm.words import sequence_hashes, split_words, to_utf8_bytes
from postlens.scale.limits import TILE_ROWS
from postlens.scale.scratch import materialize
from postlens.scale.skew import (
    broadcast_if_small,
    find_keys_over_limit,
    salted_join,
    force_repartition,
)

_RUNS_PER_GROUP = 256


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, cells_per_key: float = 4
) -> DataFrame:
    """Remove repeated passages from (doc_id, text) and return (doc_id, n_words, n_removed, text).

    Words are delimited by ASCII whitespace. A word is removed if it is in a `window` of consecutive
    words that also occurs in a document with a smaller `doc_id`. Windows are compared on the
    original input, and repeats within one document are ignored. `text` is the remaining words,
    joined by single spaces. `cells_per_key` sizes the sketch and affects only performance.

    Null text has no words, and text shorter than the window keeps all its words. Rows with a null
    id are dropped, and rows sharing an id count as one document (see `deduplicate_by_id`).
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, got {window}")
    texts = deduplicate_by_id(select_texts(docs))
    candidates = filter_probable_duplicates(
        _build_anchored_runs(texts, window), "anchor", cells_per_key
    )
    confirmed, unresolved = _find_repeats_within_groups(
        _extract_excerpts(texts, _assign_anchor_groups(candidates), window), window
    )
    repeats = confirmed.unionByName(
        _find_repeats_across_groups(texts, unresolved, window)
    )
    return _remove_runs(
        texts.join(_group_runs_by_document(repeats), "doc_id", "left"), window
    )


def _group_runs_by_document(runs: DataFrame) -> DataFrame:
    """Collect each document's runs. A run is `length` consecutive windows from word `start`."""
    run = struct(*runs.drop("doc_id").columns)
    # A document's runs are spread across partitions, so map-side aggregation would not help.
    return (
        runs.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list(run).alias("runs"))
    )


def _unpack_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten the `runs` column into parent row indices and one array per run field."""
    runs = pa.Table.from_struct_array(batch["runs"].flatten())
    fields = {name: runs[name].to_numpy() for name in runs.column_names}
    return pc.list_parent_indices(batch["runs"]).to_numpy(), fields


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _build_anchored_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return all windows, collapsed into runs of consecutive windows that share an anchor."""
    ngram_size = max(window // 3, 1)

    def find_runs(batch: pa.RecordBatch) -> dict:
        words = split_words(to_utf8_bytes(batch["text"]))
        hashes = words.hashes()
        ngram_hashes = sequence_hashes(
            hashes, np.arange(len(hashes) - ngram_size + 1), ngram_size
        )
        row_idx, first_word = words.ngrams(window)
        anchors = _sliding_min(ngram_hashes, window - ngram_size + 1)[first_word]
        bounds = run_bounds(row_idx, anchors)
        run_starts = bounds[:-1]
        return {
            "doc_id": batch["doc_id"].take(row_idx[run_starts]),
            "start": first_word[run_starts] - words.bounds[row_idx[run_starts]],
            "length": np.diff(bounds),
            "anchor": anchors[run_starts].view(np.int64),
        }

    return map_in_blocks(
        texts, find_runs, "doc_id BIGINT, start INT, length INT, anchor BIGINT"
    )


def _assign_anchor_groups(runs: DataFrame) -> DataFrame:
    """Assign one `group` per anchor, salting hot anchors into several groups flagged `divided`."""
    runs = materialize(runs)
    hot_anchors = find_keys_over_limit(
        runs, ["anchor"], min(_RUNS_PER_GROUP, TILE_ROWS.of(runs))
    )
    if hot_anchors is None:
        with_shards = runs.withColumn("shards", lit(1))
    else:
        with_shards = runs.join(hot_anchors, "anchor", "left").fillna(1, "shards")
    group_expr = "xxhash64(anchor, pmod(xxhash64(doc_id), shards)) AS group"
    return with_shards.selectExpr(
        "doc_id", "start", "length", group_expr, "shards > 1 AS divided"
    )


def _extract_excerpts(texts: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """Add `text` to each run: the words covered by its windows, joined by single spaces."""

    def extract_batch(batch: pa.RecordBatch) -> dict:
        words, (row_idx, fields) = split_words(
            to_utf8_bytes(batch["text"])
        ), _unpack_runs(batch)
        counts = fields["length"] + window - 1
        word_idx = concat_ranges(words.bounds[row_idx] + fields["start"], counts)
        text = words.joined(word_idx, counts_to_bounds(counts))
        return {"doc_id": batch["doc_id"].take(row_idx), **fields, "text": text}

    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in [*runs.dtypes, ("text", "binary")]
    )
    return map_in_blocks(
        texts.join(_group_runs_by_document(runs), "doc_id"), extract_batch, schema
    )


def _find_repeats_within_groups(
    excerpts: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return the runs confirmed as repeats within their group, and the unresolved windows.

    Identical windows share their anchor's group and are resolved there. Each group of a salted
    anchor leaves only its earliest occurrences unresolved, as single-window runs with a `hash` of
    their words.
    """

    def resolve_partition(batches: Batches) -> Iterator[dict]:
        for batch in rebatch_by_group(batches, ["group"]):
            yield from _resolve_local_repeats(batch, window)

    grouped = force_repartition(
        excerpts.drop("length"), ["group"]
    ).sortWithinPartitions("group")
    schema = "doc_id BIGINT, start INT, length INT, hash BIGINT"
    runs = materialize(map_task(grouped, resolve_partition, schema))
    return runs.filter("hash IS NULL").drop("hash"), runs.filter("hash IS NOT NULL")


def _resolve_local_repeats(excerpts: pa.RecordBatch, window: int) -> Iterator[dict]:
    """Yield the runs confirmed as repeats within this batch, then the unresolved windows."""
    words = split_words(to_utf8_bytes(excerpts["text"]))
    row_idx, first_word = words.ngrams(window)
    doc_id = excerpts["doc_id"].to_numpy()[row_idx]
    start = excerpts["start"].to_numpy()[row_idx] + first_word - words.bounds[row_idx]

    content_ids = words.sequence_numbers(window)[first_word]
    min_doc_id = np.full(len(words.starts), doc_id.max())
    np.minimum.at(min_doc_id, content_ids, doc_id)
    is_repeat = doc_id > min_doc_id[content_ids]

    def build_runs(
        idx: np.ndarray, lengths: np.ndarray, hashes: np.ndarray | pa.Array
    ) -> dict:
        return {
            "doc_id": doc_id[idx],
            "start": start[idx],
            "length": lengths,
            "hash": hashes,
        }

    repeat_idx = np.flatnonzero(is_repeat)
    bounds = run_bounds(
        doc_id[repeat_idx], start[repeat_idx] - np.arange(len(repeat_idx))
    )
    yield build_runs(
        repeat_idx[bounds[:-1]], np.diff(bounds), pa.nulls(len(bounds) - 1, pa.int64())
    )

    is_salted = excerpts["divided"].to_numpy(zero_copy_only=False)[row_idx]
    unresolved_idx = np.flatnonzero(is_salted & ~is_repeat)
    hashes = sequence_hashes(words.hashes(), first_word[unresolved_idx], window)
    yield build_runs(
        unresolved_idx, np.ones_like(unresolved_idx), hashes.view(np.int64)
    )


def _find_repeats_across_groups(
    texts: DataFrame, unresolved: DataFrame, window: int
) -> DataFrame:
    """Return the unresolved windows that also occur in another group with a smaller `doc_id`.

    Most hashes are unique, so only windows that share one are re-read to compare their words.
    A passage found in most documents is unresolved in many groups; salted joins handle that skew.
    """
    shared_hashes = materialize(unresolved.groupBy("hash").count().filter("count > 1"))
    if shared_hashes.isEmpty():
        return unresolved.drop("hash").filter(lit(False))
    candidates = salted_join(
        unresolved, shared_hashes, ["hash"], "left_semi", spread=["doc_id"]
    )
    candidates = materialize(candidates.drop("hash"))
    doc_ids = broadcast_if_small(candidates.select("doc_id").distinct())
    excerpts = materialize(
        _extract_excerpts(
            texts.join(doc_ids, "doc_id", "left_semi"), candidates, window
        )
    )
    earliest = excerpts.groupBy("text").agg(F.min("doc_id").alias("first_holder"))
    joined = salted_join(excerpts, earliest, ["text"], spread=["doc_id", "start"])
    return joined.filter("doc_id > first_holder").select(*candidates.columns)


def _remove_runs(texts: DataFrame, window: int) -> DataFrame:
    def remove_from_batch(batch: pa.RecordBatch) -> dict:
        words, (row_idx, runs) = split_words(
            to_utf8_bytes(batch["text"])
        ), _unpack_runs(batch)
        first_word = words.bounds[row_idx] + runs["start"]
        run_ends = np.zeros(len(words.starts), np.int64)
        run_ends[first_word] = first_word + runs["length"] + window - 1
        keep_mask = np.maximum.accumulate(run_ends) <= np.arange(len(run_ends))
        bounds = counts_to_bounds(keep_mask)[words.bounds]
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.counts(),
            "n_removed": words.counts() - np.diff(bounds),
            "text": words.joined(np.flatnonzero(keep_mask), bounds),
        }

    return map_in_blocks(
        texts,
        remove_from_batch,
        "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, text STRING",
    )
