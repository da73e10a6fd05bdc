"""Community detection: find groups of accounts and hashtags linked more densely than by chance.

The objective is modularity. It discounts edges to hub nodes, such as the hashtag that a dataset
was collected for, which would otherwise merge all communities into one.

As in the Louvain method (Blondel et al., "Fast Unfolding of Communities in Large Networks", 2008),
nodes move to their best community, the communities are contracted into the nodes of a smaller
graph, and this repeats until no merge improves modularity. Moves within a sweep are synchronous.
They use joins while a dataset's graph is large, and run in a single task once it fits in a shard.
Moves depend only on the graph, so neither the execution path nor partitioning affects the result.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from postlens.functions.modularity import label_shard
from postlens.functions.posts import account
from postlens.functions.terms import HASHTAG_PREFIX, MENTION_PREFIX
from postlens.operators.entities import hashtags, mentions
from postlens.scale.limits import SHARD_ROWS, task_count_for_input
from postlens.scale.scratch import materialize
from postlens.scale.shards import map_shards
from postlens.scale.skew import (
    find_hot_keys,
    replicate_across_shards,
    find_keys_over_limit,
    lookup_join,
    with_shard,
)

_NODE_KEY = ["dataset_id", "node"]
# `total` is the dataset's total strength, and `lot` is a hash of the name used as a tie-breaker.
_NODE_COLUMNS = [*_NODE_KEY, "strength", "total", "lot"]
_BIDIRECTIONAL_EDGES_EXPR = "stack(2, a, b, b, a) AS (node, other)"


def interaction_graph(posts: DataFrame) -> DataFrame:
    """Build undirected edges (dataset_id, a, b, weight) linking authors to `@names` and `#tags`."""
    author = concat(lit(MENTION_PREFIX), account()).alias("a")
    mention_edges = mentions(posts, "dataset_id", author).select(
        "dataset_id", "a", concat(lit(MENTION_PREFIX), "screen_name").alias("b")
    )
    hashtag_edges = hashtags(posts, "dataset_id", author).select(
        "dataset_id", "a", concat(lit(HASHTAG_PREFIX), "hashtag")
    )
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    interactions = mention_edges.union(hashtag_edges).filter("a != b")
    return interactions.groupBy("dataset_id", *endpoints).agg(
        count("*").alias("weight")
    )


def find_communities(edges: DataFrame, max_levels: int = 100) -> DataFrame:
    """Return (dataset_id, node, kind, strength, community_id, community_size) for every node.

    `community_id` is the name of the member with the highest strength (weighted degree). Each
    level contracts the graph. Raises `RuntimeError` if it does not converge within `max_levels`.
    """
    edges = materialize(edges)
    nodes = _index_nodes(edges)
    labels = _assign_labels(
        _index_arcs(edges, nodes), nodes.select(*_NODE_COLUMNS), max_levels, refine=True
    )
    members = materialize(
        nodes.join(labels, "node").selectExpr(
            "dataset_id", "name AS node", "strength", "label"
        )
    )
    communities = members.groupBy("dataset_id", "label").agg(
        F.min(struct(-col("strength"), "node"))["node"].alias("community_id"),
        count("*").alias("community_size"),
    )
    kind = when(col("node").startswith(HASHTAG_PREFIX), "hashtag").otherwise("account")
    return lookup_join(
        members, communities, ["dataset_id", "label"], spread=["node"]
    ).select(
        *_NODE_KEY, kind.alias("kind"), "strength", "community_id", "community_size"
    )


def _index_nodes(edges: DataFrame) -> DataFrame:
    """Return each `name` with its `_NODE_COLUMNS`, using a numeric `node` ID for cheaper shuffles.

    IDs are unique across datasets and sort in the same order as the names. Their lowest bit splits
    the nodes into two pseudo-random halves.
    """
    endpoints = edges.selectExpr("dataset_id", "explode(array(a, b)) AS name", "weight")
    strengths = endpoints.groupBy("dataset_id", "name").agg(
        F.sum("weight").alias("strength")
    )
    strengths = materialize(strengths)
    totals = strengths.groupBy("dataset_id").agg(F.sum("strength").alias("total"))
    nodes = lookup_join(strengths, totals, ["dataset_id"], spread=["name"])
    parity = (xxhash64("dataset_id", "name") >= 0).cast("int")
    node_id = 2 * monotonically_increasing_id() + parity
    sorted_nodes = nodes.orderBy("dataset_id", "name")
    return materialize(
        sorted_nodes.withColumns({"node": node_id, "lot": xxhash64("name")})
    )


def _index_arcs(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return (dataset_id, node, other, weight) for both directions of each edge, using node IDs."""
    indexed = edges
    for endpoint, opposite in ("ab", "ba"):
        join_key = ["dataset_id", endpoint]
        hot_keys = find_hot_keys(edges, join_key)
        node_ids = nodes.select("dataset_id", "name", "node").toDF(*join_key, "number")
        node_ids = replicate_across_shards(node_ids, join_key, hot_keys).hint("merge")
        joined = with_shard(indexed, join_key, hot_keys, [opposite]).join(
            node_ids, [*join_key, "shard"]
        )
        indexed = joined.withColumn(endpoint, col("number")).select(*edges.columns)
    return materialize(
        indexed.selectExpr("dataset_id", _BIDIRECTIONAL_EDGES_EXPR, "weight")
    )


def _assign_labels(
    arcs: DataFrame, nodes: DataFrame, levels: int, refine: bool = False
) -> DataFrame:
    """Return (node, label) for nodes that have arcs. `refine` adds a final local-moving pass."""
    large_datasets = find_keys_over_limit(arcs, ["dataset_id"], SHARD_ROWS.of(arcs))
    if large_datasets is None:
        return _label_in_tasks(arcs, nodes, levels, refine)

    def filter_graphs(how: str) -> list[DataFrame]:
        return [df.join(large_datasets, "dataset_id", how) for df in (arcs, nodes)]

    small_labels = _label_in_tasks(*filter_graphs("left_anti"), levels, refine)
    return small_labels.unionByName(
        _label_by_joins(*filter_graphs("left_semi"), levels, refine)
    )


def _convergence_error() -> RuntimeError:
    return RuntimeError("the communities were still merging at the last level allowed")


def _label_in_tasks(
    arcs: DataFrame, nodes: DataFrame, levels: int, refine: bool
) -> DataFrame:
    graphs = arcs.unionByName(nodes, allowMissingColumns=True)
    graphs = graphs.repartition(task_count_for_input(graphs), "dataset_id").withColumn(
        "shard", lit(0)
    )
    label_fn = partial(label_shard, levels=levels, refine=refine)
    labels = materialize(
        map_shards(graphs, ["dataset_id"], label_fn, "node BIGINT, label BIGINT")
    )
    if labels.filter("label IS NULL").count():
        raise _convergence_error()
    return labels.drop("dataset_id")


def _label_by_joins(
    arcs: DataFrame, nodes: DataFrame, levels: int, refine: bool
) -> DataFrame:
    graph = _Graph(arcs, nodes)
    labelled = graph.join_stronger_neighbours()
    if not labelled.filter("node != label").isEmpty():
        if levels == 0:
            raise _convergence_error()
        labelled = graph.settle(labelled)
        coarse_labels = _assign_labels(*graph.contract(labelled), levels - 1)
        labelled = _apply_moves(_with_community_value(labelled, coarse_labels, "moved"))
        if refine:
            labelled = graph.settle(labelled)
    return labelled.select("node", "label")


def _relabel(labelled: DataFrame, moves: DataFrame) -> DataFrame:
    """Update the labels of the nodes listed in `moves` (node, label)."""
    return _apply_moves(
        labelled.join(moves.toDF("node", "moved").hint("merge"), "node", "left")
    )


def _apply_moves(labelled: DataFrame) -> DataFrame:
    return materialize(
        labelled.withColumn("label", coalesce("moved", "label")).drop("moved")
    )


def _with_community_value(
    labelled: DataFrame, lookup: DataFrame, column_name: str
) -> DataFrame:
    """Left-join `lookup` (label, value) on each node's label, adding the value as `column_name`."""
    hot_keys = find_hot_keys(labelled, ["label"])
    replicated = replicate_across_shards(
        lookup.toDF("label", column_name), ["label"], hot_keys
    ).hint("merge")
    sharded = with_shard(labelled, ["label"], hot_keys, ["node"])
    return sharded.join(replicated, ["label", "shard"], "left").select(
        *labelled.columns, column_name
    )


class _Graph:
    """One contraction level of the large graphs. `labelled` is (node, strength, total, label)."""

    def __init__(self, arcs: DataFrame, nodes: DataFrame):
        self._arcs, self._nodes = arcs, nodes
        # Arcs are symmetric, so both endpoints have the same hot keys.
        self._hubs = find_hot_keys(arcs, ["node"])

    def _look_up(
        self, arcs: DataFrame, endpoint: str, lookup: DataFrame, *column_names: str
    ) -> DataFrame:
        """Join `lookup` (node, ...) on one arc `endpoint`, adding its values as `column_names`."""
        hot_keys = (
            None
            if self._hubs is None
            else self._hubs.withColumnRenamed("node", endpoint)
        )
        replicated = replicate_across_shards(
            lookup.toDF(endpoint, *column_names), [endpoint], hot_keys
        ).hint("merge")
        sharded = with_shard(arcs, [endpoint], hot_keys, ["node", "other"])
        return sharded.join(replicated, [endpoint, "shard"]).drop("shard")

    def join_stronger_neighbours(self) -> DataFrame:
        """Label each node with the neighbour giving the highest modularity gain, or with itself.

        To prevent swaps and chains, a node only merges into a higher-strength neighbour that is not
        moving. The highest-gain pair always merges, so moves stop only at convergence.
        """
        node_stats = self._nodes.select("node", "strength", "total", "lot")
        arcs = self._look_up(
            self._arcs, "other", node_stats.drop("total"), "theirs", "their_lot"
        )
        arcs = self._look_up(arcs, "node", node_stats, "strength", "total", "lot")
        gain = expr("weight - double(strength) * theirs / total AS gain")
        is_stronger = expr(
            "theirs > strength OR theirs = strength AND their_lot > lot AS stronger"
        )
        proposed_moves = materialize(
            arcs.groupBy("node")
            .agg(F.max(struct(gain, "their_lot", "other", is_stronger)).alias("best"))
            .filter("best.gain > 0 AND best.stronger")
            .select("node", "best.other")
        )
        stationary_nodes = node_stats.select("node").join(
            proposed_moves.hint("merge"), "node", "left_anti"
        )
        accepted_moves = self._look_up(
            proposed_moves, "other", stationary_nodes
        ).select("node", "other")
        return _relabel(
            node_stats.drop("lot").withColumn("label", col("node")), accepted_moves
        )

    def settle(self, labelled: DataFrame) -> DataFrame:
        """Run one local-moving pass, half the nodes at a time so neighbours rarely swap labels."""
        return self._sweep(self._sweep(labelled, half=0), half=1)

    def _sweep(self, labelled: DataFrame, half: int) -> DataFrame:
        """Move each node in `half` to its highest-gain community, which may be its current one."""
        is_active = col("node") % 2 == half
        volumes = labelled.groupBy("label").agg(F.sum("strength"))
        memberships = _with_community_value(labelled, volumes, "volume").select(
            "node", "label", "volume"
        )
        community_weights = (
            self._look_up(
                self._arcs.filter(is_active), "other", memberships, "label", "volume"
            )
            .select("node", col("label").alias("other"), "volume", "weight")
            .union(memberships.filter(is_active).withColumn("weight", lit(0)))
            .groupBy("node", "other", "volume")
            .agg(F.sum("weight").alias("pull"))
        )
        active_nodes = labelled.filter(is_active)
        candidates = self._look_up(
            community_weights, "node", active_nodes, "strength", "total", "label"
        )
        gain = expr(
            "pull - double(strength) * (volume - IF(other = label, strength, 0)) / total"
        )
        best_label = F.max(struct(gain, expr("other = label"), "other"))["other"]
        return _relabel(labelled, candidates.groupBy("node").agg(best_label))

    def contract(self, labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Contract each community into one node and return the resulting arcs and nodes.

        Communities with no arcs to other communities are final and are excluded.
        """
        labels = labelled.select("node", "label")
        arcs = self._look_up(
            self._arcs.filter("node < other"), "node", labels, "source"
        )
        coarse_arcs = materialize(
            self._look_up(arcs, "other", labels, "target")
            .filter("source != target")
            .withColumns(
                {"a": least("source", "target"), "b": greatest("source", "target")}
            )
            .groupBy("dataset_id", "a", "b")
            .agg(F.sum("weight").alias("weight"))
            .selectExpr("dataset_id", _BIDIRECTIONAL_EDGES_EXPR, "weight")
        )
        strengths = (
            labelled.groupBy("label").agg(F.sum("strength")).toDF("node", "strength")
        )
        connected_nodes = strengths.join(
            coarse_arcs.select("node").distinct().hint("merge"), "node"
        )
        coarse_nodes = self._nodes.drop("strength").join(
            connected_nodes.hint("merge"), "node"
        )
        return coarse_arcs, materialize(coarse_nodes.select(*_NODE_COLUMNS))
