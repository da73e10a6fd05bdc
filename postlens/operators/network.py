"""Per-dataset mention graphs: edges, degrees, connected components and PageRank."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, expr, lit

from postlens.functions.posts import account
from postlens.operators.components import connected_components
from postlens.operators.entities import mentions
from postlens.scale.limits import task_count_for_input
from postlens.scale.scratch import materialize
from postlens.scale.shards import map_shards, index_nodes
from postlens.scale.skew import (
    find_hot_keys,
    replicate_across_shards,
    lookup_join,
    with_shard,
)

PAGERANK_ITERATIONS = 20
DAMPING = 0.85

_ACCOUNT_KEY = ["dataset_id", "account"]


def mention_links(posts: DataFrame) -> DataFrame:
    """Return lowercased edges (dataset_id, source, target, count), excluding self-mentions."""
    return (
        mentions(posts, "dataset_id", account().alias("source"))
        .filter("source != screen_name")
        .groupBy("dataset_id", "source", col("screen_name").alias("target"))
        .count()
    )


def mention_degrees(edges: DataFrame) -> DataFrame:
    """Return (dataset_id, account, sent, received, out_degree, in_degree, mutual) per account."""
    both_directions = "stack(2, source, target, count, 0L, target, source, 0L, count)"
    neighbors = (
        edges.selectExpr(
            "dataset_id", f"{both_directions} AS (account, partner, outgoing, incoming)"
        )
        .groupBy(*_ACCOUNT_KEY, "partner")
        .agg(F.sum("outgoing").alias("outgoing"), F.sum("incoming").alias("incoming"))
    )
    has_outgoing = col("outgoing") > 0
    has_incoming = col("incoming") > 0
    return neighbors.groupBy(*_ACCOUNT_KEY).agg(
        F.sum("outgoing").alias("sent"),
        F.sum("incoming").alias("received"),
        count_if(has_outgoing).alias("out_degree"),
        count_if(has_incoming).alias("in_degree"),
        count_if(has_outgoing & has_incoming).alias("mutual"),
    )


def mention_components(edges: DataFrame) -> DataFrame:
    """Return connected components as (dataset_id, account, component_id, component_size)."""
    undirected_edges = edges.select(
        "dataset_id", col("source").alias("a"), col("target").alias("b")
    )
    return connected_components(undirected_edges, ["dataset_id"]).selectExpr(
        "dataset_id",
        "node AS account",
        "component AS component_id",
        "size AS component_size",
    )


def pagerank(edges: DataFrame, iterations: int = PAGERANK_ITERATIONS) -> DataFrame:
    """Compute PageRank as (dataset_id, account, score). Scores sum to 1 within each dataset.

    Initial scores are uniform, edges are weighted by mention count, and dangling nodes distribute
    their score evenly to all accounts. Most graphs fit in one shard and are iterated within a
    task, with a single shuffle. Larger graphs require a distributed join per iteration.
    """
    edges = materialize(edges)
    large_datasets = find_hot_keys(edges, ["dataset_id"])
    if large_datasets is None:
        return _pagerank_in_tasks(edges, iterations)
    small_graph_scores = _pagerank_in_tasks(
        edges.join(large_datasets, "dataset_id", "left_anti"), iterations
    )
    large_graph_scores = _pagerank_by_joins(
        edges.join(large_datasets, "dataset_id", "left_semi"), iterations
    )
    return small_graph_scores.unionByName(large_graph_scores)


def _pagerank_in_tasks(edges: DataFrame, iterations: int) -> DataFrame:
    def run_power_iteration(graph: pa.Table) -> dict:
        accounts, source, target = index_nodes(graph["source"], graph["target"])
        counts = graph["count"].to_numpy()
        num_nodes = len(accounts)
        weights = DAMPING * counts / np.bincount(source, counts)[source]
        scores = np.full(num_nodes, 1 / num_nodes)
        for _ in range(iterations):
            incoming_rank = np.bincount(target, scores[source] * weights, num_nodes)
            scores = incoming_rank + (1 - incoming_rank.sum()) / num_nodes
        return {"account": accounts, "score": scores}

    single_shard_edges = edges.withColumn("shard", lit(0))
    return map_shards(
        single_shard_edges,
        ["dataset_id"],
        run_power_iteration,
        "account STRING, score DOUBLE",
    )


def _pagerank_by_joins(edges: DataFrame, iterations: int) -> DataFrame:
    edges = edges.withColumnRenamed("source", "account")
    hot_keys = find_hot_keys(edges, _ACCOUNT_KEY)
    join_key = [*_ACCOUNT_KEY, "shard"]
    outgoing_totals = edges.groupBy(*_ACCOUNT_KEY).agg(F.sum("count").alias("sent"))
    weights = materialize(
        with_shard(edges, _ACCOUNT_KEY, hot_keys, ["target"])
        .join(
            replicate_across_shards(outgoing_totals, _ACCOUNT_KEY, hot_keys), join_key
        )
        .select(
            *join_key, "target", (DAMPING * col("count") / col("sent")).alias("share")
        )
    )
    endpoints = edges.select(
        "dataset_id", explode(array("account", "target")).alias("account")
    )
    zero_contributions = materialize(
        endpoints.distinct().withColumn("received", lit(0.0))
    )

    # Persist partitioned and sorted by the join key so that each iteration shuffles only the scores.
    weights = (
        weights.repartition(task_count_for_input(weights), *join_key)
        .sortWithinPartitions(*join_key)
        .persist()
    )
    scores = _redistribute_remaining_rank(zero_contributions)
    try:
        for _ in range(iterations):
            # Without the hint, Spark may broadcast one side through the driver in every iteration.
            scored_edges = weights.join(
                replicate_across_shards(scores, _ACCOUNT_KEY, hot_keys).hint("merge"),
                join_key,
            )
            contributions = scored_edges.selectExpr(
                "dataset_id", "target", "score * share"
            )
            incoming_rank = (
                zero_contributions.union(contributions)
                .groupBy(*_ACCOUNT_KEY)
                .sum("received")
            )
            scores = _redistribute_remaining_rank(
                materialize(incoming_rank.toDF(*_ACCOUNT_KEY, "received"))
            )
    finally:
        weights.unpersist()
    return scores


def _redistribute_remaining_rank(incoming_rank: DataFrame) -> DataFrame:
    """Compute each account's score as its incoming rank plus an equal share of the remainder."""
    remaining_rank = incoming_rank.groupBy("dataset_id").agg(
        expr("(1 - sum(received)) / count(*) AS rest")
    )
    joined = lookup_join(
        incoming_rank, remaining_rank, ["dataset_id"], spread=["account"]
    )
    return joined.select(*_ACCOUNT_KEY, expr("received + rest AS score"))
