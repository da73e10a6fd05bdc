"""Vectorized operations on shards: groups of rows sized to fit in a single task."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def map_shards(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], dict],
    columns: str,
) -> DataFrame:
    """Apply `function` per (`keys`, `shard`) group and return `keys` plus its output `columns`."""

    def process_shard(key_values: tuple, shard: pa.Table) -> pa.Table:
        result = pa.table(function(shard))
        for name, value in zip(keys, key_values):
            result = result.append_column(name, pa.repeat(value, result.num_rows))
        return result

    schema = StructType(
        [*rows.select(*keys).schema.toNullable(), *StructType.fromDDL(columns)]
    )
    return rows.groupBy(*keys, "shard").applyInArrow(process_shard, schema)


def index_of(values: pa.ChunkedArray, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is not found."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()


def index_nodes(
    src: pa.ChunkedArray, dst: pa.ChunkedArray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return an edge list's sorted distinct nodes, and `src` and `dst` as indices into them."""
    nodes = pc.unique(pa.chunked_array(src.chunks + dst.chunks)).sort()
    return nodes, index_of(src, nodes), index_of(dst, nodes)


def find_roots_and_depths(parents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the root and depth of each node in a forest where each root is its own parent."""
    depths = (parents != np.arange(len(parents))).astype(np.int32)
    while not np.array_equal(grandparents := parents[parents], parents):
        parents, depths = grandparents, depths + depths[parents]
    return parents, depths


def component_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component. Indices start at 0."""
    roots = np.arange(num_nodes)
    while np.any(roots[src] != roots[dst]):
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        roots, _ = find_roots_and_depths(roots)
    return roots
