"""A distributed count-min sketch that scales with its input and is never collected on one node.

The key space is split into sections, each with a fixed-size sketch. Every partition builds a partial
sketch of its keys, the partial sketches are merged per section, and rows are shuffled to their
section for lookup. See Cormode and Muthukrishnan, "An Improved Data Stream Summary" (2005).
"""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from postlens.llm.batches import (
    Batches,
    map_task,
    pack_arrays,
    run_bounds,
    unpack_arrays,
)
from postlens.llm.words import GOLDEN, mix64
from postlens.scale.limits import SHARD_ROWS, task_count
from postlens.scale.scratch import materialize
from postlens.scale.skew import find_hot_keys, replicate_across_shards, with_shard

DEPTH = 3

# Counters saturate at this value, since it only matters whether a key occurs more than once.
_MIN_REPEAT_COUNT = 2
# Each partition flushes its sketch after this many batches to bound memory usage.
_BATCHES_PER_SKETCH = 32


def filter_probable_duplicates(
    df: DataFrame, key: str, cells_per_key: float = 4
) -> DataFrame:
    """Return the rows whose 64-bit hash `key` is estimated to occur more than once.

    The sketch never underestimates, so there are no false negatives. With four counters per key in
    each sketch row, the false positive rate is about 1%.
    """
    df = materialize(df)
    row_count = df.count()
    num_sections = max(
        math.ceil(2 * row_count / SHARD_ROWS.of(df)), task_count(df.sparkSession)
    )
    width = max(math.ceil(cells_per_key * row_count / num_sections), 1)

    def filter_by_estimate(probes: pa.Table, sketch: pa.Table) -> pa.Table:
        counters = np.frombuffer(sketch["counters"][0].as_py(), np.uint8)
        estimates = counters[_counter_indices(probes[key].to_numpy(), width)].min(
            axis=0
        )
        return probes.drop_columns(["section", "shard"]).filter(
            estimates >= _MIN_REPEAT_COUNT
        )

    merged = _merge(
        _build_partition_sketches(df.select(key), num_sections, width), width
    )
    sectioned_df = df.withColumn("section", pmod(key, lit(num_sections)))
    hot_keys = find_hot_keys(sectioned_df, ["section"])
    probes = with_shard(sectioned_df, ["section"], hot_keys, df.columns).groupBy(
        "section", "shard"
    )
    sketches = replicate_across_shards(merged, ["section"], hot_keys).groupBy(
        "section", "shard"
    )
    return probes.cogroup(sketches).applyInArrow(filter_by_estimate, df.schema)


def _counter_indices(keys: np.ndarray, width: int) -> np.ndarray:
    """Return each key's flat counter index for every row of a section's sketch."""
    rows = np.arange(DEPTH, dtype=np.uint64)[:, None]
    columns = mix64(keys.view(np.uint64) + rows * np.uint64(GOLDEN)) % width
    return (rows * width + columns).astype(np.int64)


def _build_partition_sketches(
    keys: DataFrame, num_sections: int, width: int
) -> DataFrame:
    """Return the nonzero counters of each partition's sketch as (section, cells, counts)."""

    def sketch_partition(batches: Batches) -> Iterator[dict]:
        key_arrays = (batch[0].to_numpy() for batch in batches)
        while buffered := list(islice(key_arrays, _BATCHES_PER_SKETCH)):
            values = np.concatenate(buffered)
            global_indices = values % num_sections * DEPTH * width + _counter_indices(
                values, width
            )
            global_indices, counts = np.unique(global_indices, return_counts=True)
            section, cells = np.divmod(global_indices, DEPTH * width)
            bounds = run_bounds(section)
            yield {
                "section": section[bounds[:-1]],
                "cells": pack_arrays(cells.astype(np.int32), bounds),
                "counts": pack_arrays(
                    np.minimum(counts, _MIN_REPEAT_COUNT).astype(np.uint8), bounds
                ),
            }

    return map_task(
        keys, sketch_partition, "section BIGINT, cells BINARY, counts BINARY"
    )


def _merge(sketches: DataFrame, width: int) -> DataFrame:
    """Sum the partial sketches into one (section, counters) row per section."""

    def merge_section(partials: pa.Table) -> pa.Table:
        cells, _ = unpack_arrays(partials["cells"].combine_chunks(), np.int32)
        counts, _ = unpack_arrays(partials["counts"].combine_chunks(), np.uint8)
        counters = np.minimum(
            np.bincount(cells, counts, DEPTH * width), _MIN_REPEAT_COUNT
        ).astype(np.uint8)
        return pa.table(
            {"section": partials["section"][:1], "counters": [counters.tobytes()]}
        )

    return sketches.groupBy("section").applyInArrow(
        merge_section, "section BIGINT, counters BINARY"
    )
