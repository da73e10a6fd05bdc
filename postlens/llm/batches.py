"""Utilities for running NumPy and Arrow code over a DataFrame in bounded-size batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bytes of text per block, small enough for the derived arrays to fit in the CPU cache.
BLOCK_BYTES = 2**19

# Each batch is copied several times off-heap, so Spark's 64 MB default uses a lot of memory.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000

# Output rows: either a dict of columns or a list of row dicts.
Rows = dict | list[dict]
Batches = Iterable[pa.RecordBatch]


def map_task(
    df: DataFrame, func: Callable[[Batches], Iterable[Rows]], columns: str
) -> DataFrame:
    """Apply `func` to each partition's batches and convert its output to the DDL schema `columns`.

    Also sets the session's Arrow batch size limit in bytes, unless one is already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)

    def apply_with_schema(batches: Batches) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            if isinstance(result, dict):
                yield pa.RecordBatch.from_pydict(result, arrow_schema)
            else:
                yield pa.RecordBatch.from_pylist(result, arrow_schema)
        # Workers are reused, and would otherwise carry the peak memory of one job into the next.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply_with_schema, schema)


def map_in_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Rows],
    columns: str,
    by: str = "text",
) -> DataFrame:
    """Apply `func` to each block of `df` (see `blocks`)."""
    return map_task(df, lambda batches: map(func, blocks(batches, by)), columns)


def blocks(
    batches: Batches, by: str = "text", size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of whole rows, each with about `size` bytes or list elements in column `by`."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[by].type)
            else pc.binary_length
        )
        for row_slice in split_by_weight(
            length_fn(batch[by]).fill_null(0).to_numpy(), size
        ):
            yield batch[row_slice]


def split_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split `weights` into contiguous slices, each summing to under `limit` plus its last weight."""
    offsets = np.cumsum(weights, dtype=np.int64) - weights
    return [
        slice(*endpoints)
        for endpoints in pairwise(run_bounds(offsets // limit).tolist())
    ]


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the row count."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the `run_bounds` of a batch's numeric key columns."""
    return run_bounds(*(batch[key].to_numpy() for key in keys))


def rebatch_by_group(batches: Batches, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `keys` so that no group spans multiple batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = group_bounds(combined, keys)[-2]
        pending = [combined[last_group_start:]]
        if last_group_start:
            yield combined[:last_group_start]
    yield from pending


def counts_to_bounds(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + counts[i])` for every i."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive bounds. Empty segments sum to 0."""
    sums = np.add.reduceat(np.append(values, values.dtype.type(0)), bounds)[:-1]
    return np.where(np.diff(bounds) > 0, sums, 0)


def lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat `values` and the row offsets in `bounds`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def pack_arrays(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Like `lists`, but pack each row into a binary value that Spark moves without unpacking."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack_arrays(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row bounds of a binary column. Inverse of `pack_arrays`."""
    _, offsets, data = (column := column.cast(pa.binary())).buffers()
    byte_bounds = np.frombuffer(
        offsets, np.int32, len(column) + 1, 4 * column.offset
    ).astype(np.int64)
    values = np.frombuffer(data[byte_bounds[0] : byte_bounds[-1]], dtype)
    return values, (byte_bounds - byte_bounds[0]) // values.itemsize
