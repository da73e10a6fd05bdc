"""Compute connected components for multiple graphs at once."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least, min_by, xxhash64

from postlens.scale.limits import SHARD_ROWS
from postlens.scale.scratch import materialize
from postlens.scale.shards import component_roots, map_shards, index_nodes
from postlens.scale.skew import find_keys_over_limit, lookup_join, with_shard


def connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return (`keys`, node, component, size) for each node in the undirected edges (`keys`, a, b).

    Each value of `keys` identifies a separate graph. A component's ID is its smallest node.

    Edges are partitioned into shards of bounded size and each shard's components are computed
    within a task. This fully resolves graphs that fit in one shard. Larger graphs are contracted
    by their per-shard components and resharded, shrinking geometrically. See Łącki et al.,
    "Connected Components at Scale via Local Contractions" (2018).
    """
    edges = materialize(edges.select(*keys, "a", "b"))
    node_type = edges.schema["a"].dataType.simpleString()
    # Always count rows: dense graphs compress well, so a small file may hold millions of edges.
    oversized_keys = find_keys_over_limit(edges, keys, SHARD_ROWS.of(edges))
    shard_components = map_shards(
        with_shard(edges, keys, oversized_keys, ["a", "b"]),
        keys,
        _find_shard_components,
        f"node {node_type}, component {node_type}, size BIGINT",
    )
    if oversized_keys is None:
        return shard_components
    shard_components = materialize(shard_components)
    resolved = shard_components.join(oversized_keys, list(keys), "left_anti")
    return resolved.unionByName(
        _merge_shard_components(
            shard_components.join(oversized_keys, list(keys), "left_semi"), keys
        )
    )


def _find_shard_components(edges: pa.Table) -> dict:
    nodes, a, b = index_nodes(edges["a"], edges["b"])
    roots = component_roots(len(nodes), a, b)
    return {
        "node": nodes,
        "component": nodes.take(roots),
        "size": np.bincount(roots)[roots],
    }


def _merge_shard_components(
    shard_components: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge provisional per-shard components into the global components of each graph."""
    node_key = [*keys, "node"]
    # Select labels by hash rather than by ID so that even a path of sorted node IDs contracts.
    min_hash_label = min_by("component", xxhash64("component", "size"))
    labels = materialize(
        shard_components.groupBy(*node_key).agg(min_hash_label.alias("label"))
    )

    label_edges = (
        shard_components.join(labels, node_key)
        .select(*keys, "label", "component")
        .distinct()
    )
    label_edges = materialize(label_edges.toDF(*keys, "a", "node"))
    contracted_edges = (
        lookup_join(label_edges, labels, node_key, spread=["a"])
        .filter("a != label")
        .select(
            *keys, least("a", "label").alias("a"), greatest("a", "label").alias("b")
        )
        .distinct()
    )
    merged = connected_components(contracted_edges, keys).select(*node_key, "component")

    node_groups = lookup_join(
        labels,
        merged.toDF(*keys, "label", "merged"),
        [*keys, "label"],
        "left",
        spread=["node"],
    ).select(*node_key, coalesce("merged", "label").alias("group"))
    components = node_groups.groupBy(*keys, "group").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(node_groups, components, [*keys, "group"], spread=["node"]).drop(
        "group"
    )
