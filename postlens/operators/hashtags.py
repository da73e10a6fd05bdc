"""Hashtag co-occurrence and per-hashtag drilldown statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    expr,
    struct,
    when,
)

from postlens.functions.posts import HASHTAGS, MENTIONS, account, lowercase_array
from postlens.operators.entities import hashtags
from postlens.operators.panels import TOP_ENTITIES, top_hashtags
from postlens.scale.scratch import materialize, materialize_if_large
from postlens.scale.skew import lookup_join, pair_join, with_suffix

_HASHTAG_KEY = ["dataset_id", "hashtag"]


def hashtag_cooccurrence(posts: DataFrame) -> DataFrame:
    """Return (dataset_id, hashtag_a, hashtag_b, posts, jaccard) for tags that co-occur in a post.

    If a post was collected more than once, the union of the tags in its records is used.
    """
    post_key = ["dataset_id", "id"]
    post_tags = materialize(hashtags(posts, *post_key).distinct())
    pairs = (
        pair_join(with_suffix(post_tags, post_key, "_a"), post_tags, post_key)
        .withColumnRenamed("hashtag", "hashtag_b")
        .filter("hashtag_a < hashtag_b")
        .groupBy("dataset_id", "hashtag_a", "hashtag_b")
        .agg(count("*").alias("posts"))
    )
    pairs = materialize_if_large(pairs)
    tag_totals = materialize_if_large(post_tags.groupBy(*_HASHTAG_KEY).count())
    for side, other_side in ("ab", "ba"):
        keyed = pairs.withColumn("hashtag", col(f"hashtag_{side}"))
        with_totals = lookup_join(
            keyed, tag_totals, _HASHTAG_KEY, spread=[f"hashtag_{other_side}"]
        )
        pairs = with_totals.withColumnRenamed("count", f"posts_{side}")
    jaccard = expr("posts / (posts_a + posts_b - posts) AS jaccard")
    return pairs.select("dataset_id", "hashtag_a", "hashtag_b", "posts", jaccard)


def _most_frequent(kind: str) -> Column:
    """Return the `item` of `kind` with the highest `count`, breaking ties by `item` descending."""
    return F.max(when(col("kind") == kind, struct("count", "item")))["item"]


def hashtag_drilldown(posts: DataFrame, k: int = TOP_ENTITIES) -> DataFrame:
    """Summarize the posts containing each of a dataset's top `k` hashtags.

    Returns (dataset_id, hashtag, lines, posts, authors, next_hashtag, top_mention).
    """
    post_tags = posts.select(
        "dataset_id",
        "seq",
        "id",
        account().alias("account"),
        lowercase_array(HASHTAGS).alias("tags"),
        lowercase_array(MENTIONS).alias("names"),
    ).withColumn("hashtag", explode(array_distinct("tags")))
    top_tag_posts = lookup_join(
        post_tags, top_hashtags(posts, k), _HASHTAG_KEY, "left_semi", spread=["seq"]
    )

    tag_stats = top_tag_posts.groupBy(*_HASHTAG_KEY).agg(
        count("*").alias("lines"),
        count_distinct("id").alias("posts"),
        count_distinct("account").alias("authors"),
    )
    top_cooccurrences = (
        top_tag_posts.unpivot(_HASHTAG_KEY, ["tags", "names"], "kind", "items")
        .select(*_HASHTAG_KEY, "kind", explode("items").alias("item"))
        .filter("item IS NOT NULL AND NOT (kind = 'tags' AND item = hashtag)")
        .groupBy(*_HASHTAG_KEY, "kind", "item")
        .count()
        .groupBy(*_HASHTAG_KEY)
        .agg(
            _most_frequent("tags").alias("next_hashtag"),
            _most_frequent("names").alias("top_mention"),
        )
    )
    return tag_stats.join(top_cooccurrences, _HASHTAG_KEY, "left")
