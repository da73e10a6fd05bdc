"""NumPy implementation of `operators.communities` for graphs that fit in a single shard.

Modularity gains and tie-breaking match the join-based implementation exactly, so both produce the
same communities.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa


def label_shard(rows: pa.Table, levels: int, refine: bool) -> dict:
    """Return each `node` with its community `label`, null if not converged within `levels`.

    `rows` contains directed edges (node, other, weight) and nodes (node, strength, total, lot).
    """
    is_node = rows["other"].is_null().to_numpy()
    node_ids, target_ids, weight, strength, total, tiebreaker = (
        rows[name].drop_null().to_numpy()
        for name in ("node", "other", "weight", "strength", "total", "lot")
    )
    nodes, order = np.unique(node_ids[is_node], return_index=True)
    endpoints = np.searchsorted(nodes, [node_ids[~is_node], target_ids])
    graph = _Shard(
        *endpoints, weight, strength[order], tiebreaker[order], nodes % 2, total[0]
    )
    labels = graph.label(levels)
    if labels is None:
        return {"node": nodes, "label": pa.nulls(len(nodes), pa.int64())}
    return {"node": nodes, "label": nodes[graph.settle(labels) if refine else labels]}


class _Shard(NamedTuple):
    """An in-memory graph with weighted, directed edges from `node` to `other`.

    Both endpoints index into the per-node arrays `strength` (weighted degree), `lot` (tiebreaker)
    and `half` (node id parity, which determines the sweep that updates the node).
    """

    node: np.ndarray
    other: np.ndarray
    weight: np.ndarray
    strength: np.ndarray
    lot: np.ndarray
    half: np.ndarray
    total: int

    def label(self, levels: int) -> np.ndarray | None:
        labels = self._join_stronger_neighbours()
        if np.array_equal(labels, np.arange(len(labels))):
            return labels
        if levels == 0:
            return None
        communities, membership = np.unique(self.settle(labels), return_inverse=True)
        coarse_labels = self._contract(communities, membership).label(levels - 1)
        return None if coarse_labels is None else communities[coarse_labels[membership]]

    def settle(self, labels: np.ndarray) -> np.ndarray:
        return self._sweep(self._sweep(labels, half=0), half=1)

    def _join_stronger_neighbours(self) -> np.ndarray:
        src_strength = self.strength[self.node]
        dst_strength = self.strength[self.other]
        gain = self.weight - src_strength.astype(float) * dst_strength / self.total
        dst_tiebreaker = self.lot[self.other]
        is_stronger = (dst_strength > src_strength) | (dst_strength == src_strength) & (
            dst_tiebreaker > self.lot[self.node]
        )
        best_edges = self._best(self.node, gain, dst_tiebreaker, self.other)
        merge_edges = best_edges[(gain[best_edges] > 0) & is_stronger[best_edges]]
        initial_labels = np.arange(len(self.strength))
        merge_target = initial_labels.copy()
        merge_target[self.node[merge_edges]] = self.other[merge_edges]
        return np.where(
            merge_target[merge_target] == merge_target, merge_target, initial_labels
        )

    def _sweep(self, labels: np.ndarray, half: int) -> np.ndarray:
        active_nodes = np.flatnonzero(self.half == half)
        edge_mask = self.half[self.node] == half
        node, community, weight_to_community = self._add_up(
            np.concatenate([self.node[edge_mask], active_nodes]),
            labels[np.concatenate([self.other[edge_mask], active_nodes])],
            np.concatenate([self.weight[edge_mask], np.zeros(len(active_nodes))]),
        )
        strength = self.strength[node]
        is_member = community == labels[node]
        volume = np.bincount(labels, self.strength)[community]
        gain = (
            weight_to_community
            - strength * (volume - strength * is_member) / self.total
        )
        best = self._best(node, gain, is_member.astype(int), community)
        new_labels = labels.copy()
        new_labels[node[best]] = community[best]
        return new_labels

    def _contract(self, communities: np.ndarray, membership: np.ndarray) -> "_Shard":
        src = membership[self.node]
        dst = membership[self.other]
        is_cut_edge = src != dst
        edges = self._add_up(
            src[is_cut_edge], dst[is_cut_edge], self.weight[is_cut_edge]
        )
        strength = np.bincount(membership, self.strength)
        return _Shard(
            *edges, strength, self.lot[communities], self.half[communities], self.total
        )

    def _add_up(
        self, src: np.ndarray, dst: np.ndarray, weight: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Group by (`src`, `dst`) and return the distinct pairs with their summed weights."""
        pair_keys, pair_indices = np.unique(
            src * len(self.strength) + dst, return_inverse=True
        )
        return *np.divmod(pair_keys, len(self.strength)), np.bincount(
            pair_indices, weight
        )

    def _best(self, node: np.ndarray, *sort_keys: np.ndarray) -> np.ndarray:
        """Return the argmax indices for each node, comparing `sort_keys` lexicographically."""
        indices = np.arange(len(node))
        for sort_key in sort_keys:
            nodes, values = node[indices], sort_key[indices]
            max_per_node = np.full(len(self.strength), values.min(initial=0))
            np.maximum.at(max_per_node, nodes, values)
            indices = indices[values == max_per_node[nodes]]
        return indices
