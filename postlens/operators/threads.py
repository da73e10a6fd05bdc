"""Reconstruct reply threads."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, min_by

from postlens.scale.scratch import materialize, materialize_if_large
from postlens.scale.shards import find_roots_and_depths, index_of, map_shards
from postlens.scale.skew import find_hot_keys, lookup_join, salted_join, with_shard

_POST_KEY = ["dataset_id", "post_id"]
_ROOT_KEY = ["dataset_id", "root_id"]


def reply_threads(posts: DataFrame) -> DataFrame:
    """Return (dataset_id, post_id, root_id, depth, thread_size) for each distinct post.

    A post's parent is the post that its first record replies to. The parent must be in the same
    dataset and have a smaller id, which rules out cycles. A post without a parent is a root.
    """
    distinct_posts = materialize(
        posts.groupBy("dataset_id", col("id").alias("post_id")).agg(
            min_by("in_reply_to_status_id", "seq").alias("parent_id")
        )
    )
    candidate_parents = distinct_posts.select(
        "dataset_id", col("post_id").alias("parent_id")
    )
    replies = salted_join(
        distinct_posts.filter("parent_id < post_id"),
        candidate_parents,
        ["dataset_id", "parent_id"],
        "left_semi",
        spread=["post_id"],
    )
    resolved_replies = _find_roots(materialize_if_large(replies))
    thread_sizes = materialize_if_large(
        resolved_replies.groupBy(*_ROOT_KEY).agg(expr("count(*) + 1 AS thread_size"))
    )
    roots = (
        distinct_posts.join(resolved_replies, _POST_KEY, "left_anti")
        .selectExpr(*_POST_KEY, "post_id AS root_id", "0 AS depth")
        .join(thread_sizes, _ROOT_KEY, "left")
        .fillna(1, "thread_size")
    )
    threads = lookup_join(
        resolved_replies, thread_sizes, _ROOT_KEY, spread=["post_id"]
    ).unionByName(roots)
    return threads.select(*_POST_KEY, "root_id", "depth", "thread_size")


def _find_roots(replies: DataFrame) -> DataFrame:
    """Return (dataset_id, post_id, root_id, depth) for each reply.

    Chains are first resolved within each shard, which is sufficient for single-shard datasets.
    Cross-shard chains are resolved by pointer jumping, doubling the distance covered per iteration.
    """
    hot_datasets = find_hot_keys(replies, ["dataset_id"])
    shards = with_shard(replies, ["dataset_id"], hot_datasets, ["post_id"])
    schema = "post_id BIGINT, root_id BIGINT, depth INT"
    pointers = materialize(
        map_shards(shards, ["dataset_id"], _find_roots_in_shard, schema)
    )
    if hot_datasets is None:
        return pointers

    single_shard = pointers.join(hot_datasets, "dataset_id", "left_anti")
    multi_shard = pointers.join(hot_datasets, "dataset_id", "left_semi").withColumn(
        "moving", lit(True)
    )
    while not multi_shard.filter("moving").isEmpty():
        next_hops = multi_shard.select(*_POST_KEY, "root_id", "depth").toDF(
            *_ROOT_KEY, "next_id", "steps"
        )
        updated = salted_join(
            multi_shard.filter("moving"),
            next_hops,
            _ROOT_KEY,
            "left",
            spread=["post_id"],
        ).selectExpr(
            *_POST_KEY,
            "coalesce(next_id, root_id) AS root_id",
            "depth + coalesce(steps, 0) AS depth",
            "next_id IS NOT NULL AS moving",
        )
        multi_shard = materialize(multi_shard.filter("NOT moving").unionByName(updated))
    return single_shard.unionByName(multi_shard.drop("moving"))


def _find_roots_in_shard(replies: pa.Table) -> dict:
    post_ids = replies["post_id"].combine_chunks()
    parent_ids = replies["parent_id"]
    parent_idx = index_of(parent_ids, post_ids)
    root_idx, depths = find_roots_and_depths(
        np.where(parent_idx < 0, np.arange(len(post_ids)), parent_idx)
    )
    return {
        "post_id": post_ids,
        "root_id": parent_ids.take(root_idx),
        "depth": depths + 1,
    }
