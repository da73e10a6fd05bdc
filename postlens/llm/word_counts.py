"""Exact word counts for a corpus.

Most words are rare, so many counts remain even after partial aggregation in each task. They are
shuffled and stored in hash buckets, with many counts packed into each row.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from postlens.llm.batches import (
    Batches,
    blocks,
    lists,
    map_task,
    pack_arrays,
    run_bounds,
    unpack_arrays,
    rebatch_by_group,
)
from postlens.llm.words import Words, split_words, to_utf8_bytes
from postlens.scale.limits import task_count

_WORD_COUNTS_SCHEMA = "bucket BIGINT, words BINARY, counts BINARY"
_BUCKETS_PER_TASK = 16
_BLOCKS_PER_COUNT = 32


def count_words(texts: DataFrame) -> DataFrame:
    """Count the words in the `text` column. Read the packed rows with `unpack_counts`."""
    num_buckets = _BUCKETS_PER_TASK * task_count(texts.sparkSession)

    def count_partition(batches: Batches) -> Iterator[dict]:
        words = (
            split_words(to_utf8_bytes(block["text"])).values()
            for block in blocks(batches)
        )
        while chunks := list(islice(words, _BLOCKS_PER_COUNT)):
            distinct_words, counts = pa.chunked_array(chunks).value_counts().flatten()
            yield _bucket_word_counts(distinct_words, counts.to_numpy(), num_buckets)

    def merge_counts(batches: Batches) -> Iterator[dict]:
        for batch in rebatch_by_group(batches, ["bucket"]):
            words, counts = unpack_counts(batch)
            encoded = words.values().dictionary_encode()
            totals = np.bincount(encoded.indices, counts).astype(np.int64)
            yield _bucket_word_counts(encoded.dictionary, totals, num_buckets)

    partial_counts = map_task(texts, count_partition, _WORD_COUNTS_SCHEMA)
    return map_task(
        partial_counts.repartition("bucket").sortWithinPartitions("bucket"),
        merge_counts,
        _WORD_COUNTS_SCHEMA,
    )


def unpack_counts(rows: pa.RecordBatch) -> tuple[Words, np.ndarray]:
    """Unpack a batch of `count_words` rows into words and their counts."""
    return (
        split_words(to_utf8_bytes(rows["words"])),
        unpack_arrays(rows["counts"], np.int64)[0],
    )


def top_k_words(word_counts: DataFrame, k: int, max_bytes: int) -> pa.Table:
    """Return (word, count) for the `k` most frequent words no longer than `max_bytes`.

    Ties are broken by word in ascending order.
    """

    def top_k_per_batch(batches: Batches) -> Iterator[dict]:
        for words, counts in map(unpack_counts, batches):
            batch = pa.record_batch({"word": words.values(), "count": counts})
            eligible = batch.filter(words.ends - words.starts <= max_bytes)
            yield eligible.sort_by([("count", "descending"), ("word", "ascending")])[
                :k
            ].to_pydict()

    candidates = map_task(word_counts, top_k_per_batch, "word BINARY, count BIGINT")
    return candidates.orderBy(desc("count"), "word").limit(k).toArrow()


def _bucket_word_counts(words: pa.Array, counts: np.ndarray, num_buckets: int) -> dict:
    joined_words = pc.binary_join(lists(words, np.array([0, len(words)])), b" ")
    bucket_ids = (
        split_words(to_utf8_bytes(joined_words)).hashes() % num_buckets
    ).astype(np.int64)
    order = np.argsort(bucket_ids)
    bounds = run_bounds(bucket_ids[order])
    return {
        "bucket": bucket_ids[order[bounds[:-1]]],
        "words": pc.binary_join(lists(words.take(order), bounds), b" "),
        "counts": pack_arrays(counts[order], bounds),
    }
