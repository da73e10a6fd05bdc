"""Hourly activity aggregates based on post creation time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, isnotnull, when

from postlens.functions.posts import account
from postlens.functions.times import post_time, utc_hour
from postlens.operators.entities import hashtags


def _hour() -> Column:
    return utc_hour(post_time(col("created_at"))).alias("hour")


def hourly_volume(posts: DataFrame) -> DataFrame:
    """Return hourly counts as (dataset_id, hour, lines, posts, retweets, authors).

    Posts with unparseable timestamps are grouped under a null hour.
    """
    retweet_id = when(isnotnull("retweeted_status.id_str"), col("id"))
    return posts.groupBy("dataset_id", _hour()).agg(
        count("*").alias("lines"),
        count_distinct("id").alias("posts"),
        count_distinct(retweet_id).alias("retweets"),
        count_distinct(account()).alias("authors"),
    )


def hourly_hashtags(posts: DataFrame) -> DataFrame:
    """Return distinct post counts across all datasets as (hour, hashtag, posts)."""
    occurrences = hashtags(posts, _hour(), "id").filter("hour IS NOT NULL").distinct()
    return occurrences.groupBy("hour", "hashtag").agg(count("*").alias("posts"))
