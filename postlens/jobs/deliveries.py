"""Incremental jobs that merge a batch (the `posts` table in `data_dir`) into `output_dir`.

The jobs are idempotent: `delivery` names the batch, and reapplying the same name is a no-op.
"""

from pyspark.sql import DataFrame, SparkSession

from postlens.jobs import get_photo_fetcher
from postlens.plans.incremental import EntityCounters, FollowerCounts, ImageClusters
from postlens.sources.tables import read_table


def add_to_entity_counters(
    spark: SparkSession, data_dir: str, output_dir: str, delivery: str
) -> DataFrame:
    """Add a batch of posts to the stored hashtag, mention and photo counters."""
    counters = EntityCounters(spark, f"{output_dir}/entity_counters")
    counters.add(read_table(spark, data_dir, "posts"), delivery)
    return counters.table.read()


def add_to_follower_counts(
    spark: SparkSession, data_dir: str, output_dir: str, delivery: str
) -> DataFrame:
    """Upsert the stored follower counts from a batch of posts, which may arrive out of order."""
    follower_counts = FollowerCounts(spark, f"{output_dir}/followers")
    follower_counts.add(read_table(spark, data_dir, "posts"), delivery)
    return follower_counts.table.read()


def add_to_image_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    delivery: str,
    live: bool = False,
) -> DataFrame:
    """Add a batch's photos to the stored clusters without rehashing existing images."""
    fetcher = get_photo_fetcher(spark, data_dir, live)
    cluster_store = ImageClusters(spark, f"{output_dir}/image_clusters", fetcher)
    cluster_store.add(read_table(spark, data_dir, "posts"), delivery)
    return cluster_store.clusters()
