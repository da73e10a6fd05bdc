"""Jobs for approximate statistics and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from postlens.jobs import get_output_path
from postlens.operators import recommend, segments, sketches
from postlens.sources.tables import read_table


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct post, author, hashtag and URL counts, per dataset and overall.

    Each dataset's sketches are saved, so `sketches.merge_sketches` can later combine any set of
    datasets for an estimate without rescanning their posts.
    """
    path = get_output_path(spark, output_dir, "dataset_sketches")
    dataset_sketches = sketches.dataset_sketches(read_table(spark, data_dir, "posts"))
    dataset_sketches.write.parquet(path)
    saved_sketches = spark.read.schema(dataset_sketches.schema).parquet(path)
    return sketches.distinct_estimates(
        saved_sketches.union(sketches.merge_sketches(saved_sketches))
    )


def approx_frequent_entities(
    spark: SparkSession, data_dir: str, min_share: float = sketches.MIN_FREQUENT_SHARE
) -> DataFrame:
    """Find heavy-hitter hashtags, mentions and URLs across datasets without counting every one."""
    return sketches.frequent_entities(read_table(spark, data_dir, "posts"), min_share)


def approx_follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of author follower counts per dataset."""
    return sketches.follower_quantiles(read_table(spark, data_dir, "posts"))


def recommend_hashtags(
    spark: SparkSession,
    data_dir: str,
    hold_out: bool = True,
    seed: int = 0,
    min_hashes: int = recommend.MIN_HASHES,
) -> DataFrame:
    """Recommend ten new hashtags per account for query expansion.

    With `hold_out`, each active account's latest hashtag is excluded from training, so the
    recommendations can be evaluated by their hit rate on the held-out hashtags.
    """
    account_tags = recommend.account_tags(read_table(spark, data_dir, "posts"))
    if hold_out:
        account_tags = recommend.hold_out_newest(account_tags).filter("NOT held_out")
    return recommend.recommend_hashtags(account_tags, seed=seed, min_hashes=min_hashes)


def author_segments(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Cluster all accounts into four segments by follower, following and post counts."""
    profiles = segments.account_profiles(read_table(spark, data_dir, "posts"))
    return segments.segment_accounts(profiles, seed=seed)
