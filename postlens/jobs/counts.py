"""Jobs that compute per-dataset count tables and edge lists."""

from pyspark.sql import DataFrame, SparkSession

from postlens.jobs import get_output_path
from postlens.operators import authors, entities, retweets, timeline
from postlens.scale.scratch import materialize
from postlens.sources.outputs import WRITERS
from postlens.sources.tables import read_table


def _save_counts(counts: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Materialize counts to avoid recomputation, then write CSV per dataset, sorted by key."""
    counts = materialize(counts)
    WRITERS[name](counts, get_output_path(counts.sparkSession, output_dir, name))
    return counts


def _save_edges(edges: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write an edge list as CSV per dataset, in input line order."""
    WRITERS[name](edges, get_output_path(edges.sparkSession, output_dir, name))
    return edges.drop("seq")


def hashtag_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count occurrences of each hashtag per dataset and write the counts as CSV."""
    counts = entities.hashtag_counts(read_table(spark, data_dir, "posts"))
    return _save_counts(counts, output_dir, "hashtag_counts")


def mention_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count mentions of each account per dataset and write the counts as CSV."""
    counts = entities.mention_counts(read_table(spark, data_dir, "posts"))
    return _save_counts(counts, output_dir, "mention_counts")


def url_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count occurrences of each URL per dataset and write the counts as CSV."""
    counts = entities.url_counts(read_table(spark, data_dir, "posts"))
    return _save_counts(counts, output_dir, "url_counts")


def domain_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count links to each domain per dataset and write the counts as CSV."""
    counts = entities.domain_counts(read_table(spark, data_dir, "posts"))
    return _save_counts(counts, output_dir, "domain_counts")


def photo_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count occurrences of each photo URL per dataset and write the counts as CSV."""
    counts = entities.photo_counts(read_table(spark, data_dir, "posts"))
    return _save_counts(counts, output_dir, "photo_counts")


def follower_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Get each author's last-seen follower count per dataset and write the counts as CSV."""
    counts = authors.follower_counts(read_table(spark, data_dir, "posts"))
    return _save_counts(counts, output_dir, "follower_counts")


def follow_ratios(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each author's follower-to-following ratio and write the ratios as CSV."""
    ratios = authors.follow_ratios(read_table(spark, data_dir, "posts"))
    return _save_counts(ratios, output_dir, "follow_ratios")


def hashtag_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the author-to-hashtag edge list and write it as CSV for network analysis."""
    edges = entities.hashtag_edges(read_table(spark, data_dir, "posts"))
    return _save_edges(edges, output_dir, "hashtag_edges")


def mention_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the author-to-mentioned-account edge list and write it as CSV for network analysis."""
    edges = entities.mention_edges(read_table(spark, data_dir, "posts"))
    return _save_edges(edges, output_dir, "mention_edges")


def retweet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-seen retweet count of each retweeted post per dataset."""
    return retweets.retweet_counts(read_table(spark, data_dir, "posts"))


def entity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each dataset's posts by their hashtags, mentions and photos."""
    return entities.entity_index(read_table(spark, data_dir, "posts"))


def distinct_post_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct post ids in each dataset, showing which have duplicates."""
    return entities.distinct_post_ids(read_table(spark, data_dir, "posts"))


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dataset's input lines, posts, retweets and authors per UTC hour."""
    return timeline.hourly_volume(read_table(spark, data_dir, "posts"))
