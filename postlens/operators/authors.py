"""Audience metrics per author.

Every record includes a snapshot of its author's profile. Metrics come from the author's last record
in the dataset (by `seq`), not the largest value or the newest post. Names are case-sensitive.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, max_by, when

from postlens.functions.posts import AUTHOR, follow_ratio

AUTHOR_KEY = ["dataset_id", "user"]


def author_stats(posts: DataFrame, mergeable: bool = False) -> DataFrame:
    """Return (dataset_id, user, lines, last_seq, followers, follow_ratio) for each author.

    The ratio comes from the last record in which the author follows someone. `mergeable` adds that
    record's `seq` as `ratio_seq`, which `merge_author_stats` requires.
    """
    snapshots = posts.select(
        "dataset_id",
        "seq",
        col(AUTHOR).alias("user"),
        col("user.followers_count").alias("followers"),
        follow_ratio().alias("ratio"),
    )
    ratio_seq = when(isnotnull("ratio"), col("seq"))
    aggregations = [
        count("*").alias("lines"),
        F.max("seq").alias("last_seq"),
        max_by("followers", "seq").alias("followers"),
        max_by("ratio", ratio_seq).alias("follow_ratio"),
    ]
    if mergeable:
        aggregations.append(F.max(ratio_seq).alias("ratio_seq"))
    return (
        snapshots.filter(col("user").isNotNull())
        .groupBy(*AUTHOR_KEY)
        .agg(*aggregations)
    )


def merge_author_stats(parts: DataFrame) -> DataFrame:
    """Merge partial `author_stats` aggregates in any order. The result is also mergeable."""
    return parts.groupBy(*AUTHOR_KEY).agg(
        F.sum("lines").alias("lines"),
        F.max("last_seq").alias("last_seq"),
        max_by("followers", "last_seq").alias("followers"),
        max_by("follow_ratio", "ratio_seq").alias("follow_ratio"),
        F.max("ratio_seq").alias("ratio_seq"),
    )


def followers_of(stats: DataFrame) -> DataFrame:
    """Derive `follower_counts` from precomputed `author_stats`."""
    return stats.select(*AUTHOR_KEY, col("followers").alias("count"))


def ratios_of(stats: DataFrame) -> DataFrame:
    """Derive `follow_ratios` from precomputed `author_stats`."""
    return stats.select(*AUTHOR_KEY, col("follow_ratio").alias("count")).dropna()


def follower_counts(posts: DataFrame) -> DataFrame:
    """Return (dataset_id, user, count) with each author's last follower count, even if null."""
    return followers_of(author_stats(posts))


def follow_ratios(posts: DataFrame) -> DataFrame:
    """Return (dataset_id, user, count) with each author's follower-to-following ratio.

    Authors who follow no accounts are excluded.
    """
    return ratios_of(author_stats(posts.filter("user.friends_count > 0")))
