"""Recommend additional hashtags to accounts to broaden a search.

Accounts are grouped by MinHash, so the more hashtags two accounts share, the more groups they
share. Each group aggregates all hashtags of its members, and an account is recommended the top
hashtags of its groups. The cost is linear in the number of (account, hashtag) pairs, regardless of
skew. See Das et al., "Google News Personalization: Scalable Online Collaborative Filtering" (2007).

Weights are fixed-point integers, so sums do not depend on the order in which tasks finish.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    struct,
    xxhash64,
)

from postlens.functions.posts import account
from postlens.operators.entities import hashtags
from postlens.scale.ordering import top_k, with_rank
from postlens.scale.scratch import materialize
from postlens.scale.skew import lookup_join

NUM_RECOMMENDATIONS = 10
MIN_HASHES = 8
MIN_TAGS_TO_HOLD_OUT = 3

_FIXED_POINT_SCALE = 1_000_000
# Shrink the weights of small groups by treating each as having this many extra members with no tags.
_SHRINKAGE = 10
# Very common hashtags carry little signal, so weights are divided by popularity to this power.
_POPULARITY_DISCOUNT = 0.2


def account_tags(posts: DataFrame) -> DataFrame:
    """Return (account, hashtag, first_post_id) for each hashtag an account used in any dataset."""
    occurrences = hashtags(posts, account().alias("account"), "id").filter(
        "account IS NOT NULL"
    )
    return occurrences.groupBy("account", "hashtag").agg(
        F.min("id").alias("first_post_id")
    )


def hold_out_newest(interactions: DataFrame) -> DataFrame:
    """Return (account, hashtag, held_out), flagging each account's most recently adopted hashtag.

    Nothing is held out for accounts with fewer than `MIN_TAGS_TO_HOLD_OUT` hashtags.
    """
    interactions = materialize(interactions)
    latest_tags = interactions.groupBy("account").agg(
        count("*").alias("tags"),
        F.max(struct("first_post_id", "hashtag"))["hashtag"].alias("newest"),
    )
    is_held_out = (col("tags") >= MIN_TAGS_TO_HOLD_OUT) & (
        col("hashtag") == col("newest")
    )
    joined = lookup_join(interactions, latest_tags, ["account"], spread=["hashtag"])
    return joined.select("account", "hashtag", is_held_out.alias("held_out"))


def recommend_hashtags(
    interactions: DataFrame,
    k: int = NUM_RECOMMENDATIONS,
    seed: int = 0,
    min_hashes: int = MIN_HASHES,
) -> DataFrame:
    """Return (account, rank, hashtag, score) for the top `k` hashtags each account has not used.

    An account belongs to one group for each of its `min_hashes` smallest hashtag hashes. If its
    groups yield too few unused hashtags, the most popular ones fill the gap with a score near 0.
    """
    if k < 1 or min_hashes < 1:
        raise ValueError(
            f"k and min_hashes must be at least 1, got {k} and {min_hashes}"
        )
    interactions = materialize(interactions.select("account", "hashtag"))
    activity = materialize(
        interactions.groupBy("account").agg(count("*").alias("tags"))
    )
    popularity = materialize(
        interactions.groupBy("hashtag").agg(count("*").alias("accounts"))
    )

    hashed = interactions.select(
        "account", xxhash64(lit(seed).cast("long"), "hashtag").alias("group")
    )
    smallest_hashes = top_k(hashed, ["account"], ["group"], min_hashes).drop("rank")
    members = materialize(smallest_hashes.join(activity, "account"))
    group_rankings = _rank_group_hashtags(interactions, members, popularity)
    global_ranking = with_rank(popularity, [], [desc("accounts"), "hashtag"])
    global_ranking = global_ranking.withColumn(
        "weight", expr(f"{_FIXED_POINT_SCALE} DIV rank")
    )

    candidates = _generate_candidates(members, group_rankings, ["group"], k).union(
        _generate_candidates(activity, global_ranking, [], k)
    )
    scores = (
        candidates.union(interactions.withColumn("weight", lit(None)))
        .groupBy("account", "hashtag")
        .agg(F.sum("weight").alias("weight"), bool_or(isnull("weight")).alias("used"))
        .filter("NOT used")
    )
    recommendations = top_k(scores, ["account"], [desc("weight"), "hashtag"], k)
    return recommendations.select(
        "account",
        "rank",
        "hashtag",
        (col("weight") / _FIXED_POINT_SCALE**2).alias("score"),
    )


def _rank_group_hashtags(
    interactions: DataFrame, members: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Rank the hashtags in each group as (group, hashtag, weight, rank).

    Each member contributes one vote, split evenly across its hashtags.
    """
    votes = (
        lookup_join(interactions, members, ["account"], spread=["hashtag"])
        .groupBy("group", "hashtag")
        .agg(F.sum(ceil(_FIXED_POINT_SCALE / col("tags"))).alias("votes"))
    )
    group_sizes = members.groupBy("group").agg(count("*").alias("members"))
    votes = materialize(
        lookup_join(materialize(votes), group_sizes, ["group"], spread=["hashtag"])
    )
    damping = (col("members") + _SHRINKAGE) * F.pow("accounts", _POPULARITY_DISCOUNT)
    weights = lookup_join(votes, popularity, ["hashtag"], spread=["group"]).select(
        "group",
        "hashtag",
        ceil(col("votes") / damping * _FIXED_POINT_SCALE).alias("weight"),
    )
    return with_rank(weights, ["group"], [desc("weight"), "hashtag"])


def _generate_candidates(
    accounts: DataFrame, rankings: DataFrame, join_keys: list[str], k: int
) -> DataFrame:
    """Return (account, hashtag, weight) for enough top-ranked hashtags to include `k` unused ones."""
    pages = rankings.selectExpr(
        *join_keys, f"(rank - 1) DIV {k} AS page", "hashtag", "weight"
    )
    page_requests = accounts.withColumn(
        "page", explode(sequence(lit(0), ceil(col("tags") / k)))
    )
    candidates = lookup_join(
        page_requests, pages, [*join_keys, "page"], spread=["account"]
    )
    return candidates.select("account", "hashtag", "weight")
