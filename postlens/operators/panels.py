"""Ranked panels for a dataset's summary page, and the search refinements derived from them.

Every ranking has a total order, so ranks start at 1 and have no ties. A `k` of 0 keeps all rows.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, col, concat, desc, lit

from postlens.functions.terms import (
    AUTHOR_PREFIX,
    HASHTAG_PREFIX,
    MENTION_PREFIX,
    refine_term,
)
from postlens.functions.urls import url_domain
from postlens.operators.authors import AUTHOR_KEY, author_stats
from postlens.operators.catalog import filter_by_datasets
from postlens.operators.entities import (
    hashtag_counts,
    links,
    mention_counts,
    photo_counts,
)
from postlens.operators.retweets import top_retweets
from postlens.scale.ordering import top_k

# Rows shown in each panel of a summary page.
TOP_ENTITIES = 24
TOP_LINKS = 25
TOP_AUTHORS = 25
TOP_PHOTOS = 10
SHOWN_RETWEETS = 12


def top_hashtags(posts: DataFrame, k: int = TOP_ENTITIES) -> DataFrame:
    """(dataset_id, rank, hashtag, count). Ties go to the greatest tag."""
    ranked = top_k(
        hashtag_counts(posts), ["dataset_id"], [desc("count"), desc("hashtag")], k
    )
    return ranked.select("dataset_id", "rank", "hashtag", "count")


def top_mentions(posts: DataFrame, k: int = TOP_ENTITIES) -> DataFrame:
    """Return the top `k` (dataset_id, rank, screen_name, count), breaking ties by name descending."""
    ranked = top_k(
        mention_counts(posts), ["dataset_id"], [desc("count"), desc("screen_name")], k
    )
    return ranked.select("dataset_id", "rank", "screen_name", "count")


def top_photos(posts: DataFrame, k: int = TOP_PHOTOS) -> DataFrame:
    """(dataset_id, rank, url, file, count). Ties go to the smallest URL."""
    ranked = top_k(photo_counts(posts), ["dataset_id"], [desc("count"), "url"], k)
    return ranked.select("dataset_id", "rank", "url", "file", "count")


def top_links(posts: DataFrame, k: int = TOP_LINKS) -> DataFrame:
    """Return (dataset_id, chart, rank, label, count) for the 'urls' and 'domains' charts."""
    counts = (
        links(posts, "dataset_id")
        .select(
            "dataset_id", col("url").alias("urls"), url_domain("url").alias("domains")
        )
        .unpivot("dataset_id", ["urls", "domains"], "chart", "label")
        .groupBy("dataset_id", "chart", "label")
        .count()
    )
    ranked = top_k(
        counts, ["dataset_id", "chart"], [desc("count"), asc_nulls_last("label")], k
    )
    return ranked.select("dataset_id", "chart", "rank", "label", "count")


def top_authors(posts: DataFrame, k: int = TOP_AUTHORS) -> DataFrame:
    """Return (dataset_id, chart, rank, user, value) for the 'followers' and 'follow_ratio' charts."""
    metrics = (
        author_stats(posts)
        .unpivot(AUTHOR_KEY, ["followers", "follow_ratio"], "chart", "value")
        .filter("value IS NOT NULL")
    )
    ranked = top_k(metrics, ["dataset_id", "chart"], [desc("value"), "user"], k)
    return ranked.select("dataset_id", "chart", "rank", "user", "value")


def as_panel(
    ranked: DataFrame,
    panel_name: Column,
    label_column: str,
    value_column: str = "count",
) -> DataFrame:
    """Convert a ranking to the common panel schema (dataset_id, panel, rank, label, value)."""
    panel = ranked.select(
        "dataset_id", panel_name, "rank", label_column, col(value_column).cast("double")
    )
    return panel.toDF("dataset_id", "panel", "rank", "label", "value")


def read_saved_panels(
    read_table: Callable[[str], DataFrame], k: int = TOP_ENTITIES
) -> DataFrame:
    """Build the `summary_pages` panels from saved tables, with the top `k` tags and mentions."""

    def build_panel(
        panel_name: str,
        table_name: str,
        label_column: str,
        tiebreaker: Callable,
        limit: int,
    ) -> DataFrame:
        counts = read_table(table_name).filter("count IS NOT NULL")
        ranked = top_k(
            counts, ["dataset_id"], [desc("count"), tiebreaker(label_column)], limit
        )
        return as_panel(ranked, lit(panel_name), label_column)

    retweets = read_table("top_retweets").filter(col("rank") <= SHOWN_RETWEETS)
    panels = [
        build_panel("hashtags", "hashtag_counts", "hashtag", desc, k),
        build_panel("mentions", "mention_counts", "screen_name", desc, k),
        build_panel("urls", "url_counts", "url", asc_nulls_last, TOP_LINKS),
        build_panel("domains", "domain_counts", "url", asc_nulls_last, TOP_LINKS),
        build_panel("followers", "follower_counts", "user", asc, TOP_AUTHORS),
        build_panel("follow_ratio", "follow_ratios", "user", asc, TOP_AUTHORS),
        build_panel("photos", "photo_counts", "url", asc, TOP_PHOTOS),
        as_panel(retweets, lit("retweets"), "tweet_id"),
    ]
    return reduce(DataFrame.union, panels)


def summary_pages(datasets: DataFrame, posts: DataFrame) -> DataFrame:
    """Return all panels of `datasets` as (dataset_id, panel, rank, label, value, date_path, term)."""
    posts = filter_by_datasets(posts, datasets)
    panels = [
        as_panel(top_hashtags(posts), lit("hashtags"), "hashtag"),
        as_panel(top_mentions(posts), lit("mentions"), "screen_name"),
        as_panel(top_links(posts), col("chart"), "label"),
        as_panel(top_authors(posts), col("chart"), "user", "value"),
        as_panel(top_photos(posts), lit("photos"), "url"),
        as_panel(top_retweets(posts, SHOWN_RETWEETS), lit("retweets"), "tweet_id"),
    ]
    dataset_metadata = datasets.select(
        "dataset_id", "date_path", col("text").alias("term")
    )
    return reduce(DataFrame.union, panels).join(dataset_metadata, "dataset_id")


def refine_terms(datasets: DataFrame, posts: DataFrame) -> DataFrame:
    """Refine each dataset's search term with each of its top hashtags, mentions and authors.

    Returns (dataset_id, addition, new_term, changed).
    """

    def build_refinements(
        ranked: DataFrame, prefix: str, label_column: str
    ) -> DataFrame:
        return ranked.select(
            "dataset_id", concat(lit(prefix), label_column).alias("addition")
        )

    refinements = (
        build_refinements(top_hashtags(posts), HASHTAG_PREFIX, "hashtag")
        .union(build_refinements(top_mentions(posts), MENTION_PREFIX, "screen_name"))
        .union(build_refinements(top_authors(posts), AUTHOR_PREFIX, "user").distinct())
    )
    new_term = refine_term(col("text"), col("addition"))
    return refinements.join(datasets, "dataset_id").select(
        "dataset_id",
        "addition",
        new_term.alias("new_term"),
        (new_term != col("text")).alias("changed"),
    )
