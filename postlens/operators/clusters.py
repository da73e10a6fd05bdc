"""Cluster each dataset's near-duplicate photos and measure the reach of each cluster.

`clusters` has the schema (dataset_id, file, cluster_id, cluster_size), as returned by `match_files`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    lower,
    struct,
)

from postlens.functions.perceptual import HASHES
from postlens.functions.posts import HASHTAGS, account
from postlens.functions.urls import file_stem, url_file
from postlens.operators.buckets import EXACT_MATCH_CONFIG, MatchConfig
from postlens.operators.entities import photos
from postlens.operators.media import FILE_KEY
from postlens.operators.similarity import image_clusters
from postlens.scale.ordering import with_rank
from postlens.scale.scratch import materialize
from postlens.scale.skew import lookup_join, pair_join

CLUSTER_KEY = ["dataset_id", "cluster_id"]


def dataset_images(hashed_files: DataFrame) -> DataFrame:
    """Convert the decodable files from `file_hashes` to the `images` schema, scoped by dataset."""
    return (
        hashed_files.filter("decoded")
        .select(*FILE_KEY, *HASHES)
        .toDF("scope", "name", *HASHES)
    )


def match_files(
    hashed_files: DataFrame,
    config: MatchConfig = EXACT_MATCH_CONFIG,
    known: DataFrame | None = None,
) -> DataFrame:
    """Cluster each dataset's files.

    `known` holds (dataset_id, file, cluster_id) for files that are already clustered.
    """
    if known is not None:
        known = known.select(*FILE_KEY, "cluster_id").toDF(
            "scope", "name", "cluster_id"
        )
    clusters = image_clusters(dataset_images(hashed_files), config, known)
    return clusters.toDF(*FILE_KEY, "cluster_id", "cluster_size")


def undecodable_files(hashed_files: DataFrame) -> DataFrame:
    """Return (dataset_id, file, reason) for stored files that could not be decoded as images."""
    return hashed_files.filter("NOT decoded").select(
        *FILE_KEY, col("error").alias("reason")
    )


def cluster_members(clusters: DataFrame, photo_counts: DataFrame) -> DataFrame:
    """Return (dataset_id, file, cluster_id, count), summing usage over URLs with that file name."""
    usage_counts = photo_counts.groupBy(*FILE_KEY).agg(F.sum("count").alias("count"))
    return clusters.select(*FILE_KEY, "cluster_id").join(usage_counts, FILE_KEY)


def rank_members(members: DataFrame) -> DataFrame:
    """Add `rank` per cluster, by descending count and then name. Rank 1 is the representative."""
    ranked = with_rank(members, CLUSTER_KEY, [desc("count"), "file"])
    return ranked.withColumn("rank", col("rank").cast("int"))


def cluster_summary(members: DataFrame) -> DataFrame:
    """Aggregate `cluster_members` to (dataset_id, cluster_id, files, total, top_file, top_count)."""
    return members.groupBy(*CLUSTER_KEY).agg(
        count("*").alias("files"),
        F.sum("count").alias("total"),
        F.min(struct(-col("count"), "file"))["file"].alias("top_file"),
        F.max("count").alias("top_count"),
    )


def photo_matches(clusters: DataFrame) -> DataFrame:
    """Return (dataset_id, photo_id, match_id) for all pairs in a cluster, including self-pairs.

    The output is quadratic in cluster size, so large clusters are distributed across many tasks.
    `clusters` holds the same information in one row per file.
    """
    stems = clusters.select(
        *CLUSTER_KEY, file_stem("file").alias("match_id")
    ).distinct()
    stems = materialize(stems)
    pairs = pair_join(
        stems.withColumnRenamed("match_id", "photo_id"), stems, CLUSTER_KEY
    )
    return pairs.select("dataset_id", "photo_id", "match_id").distinct()


def cluster_reach(clusters: DataFrame, posts: DataFrame) -> DataFrame:
    """Return (dataset_id, cluster_id, posts, first_post_id, authors, top_hashtag) per cluster."""
    tags = col(HASHTAGS).alias("tags")
    post_photos = photos(
        posts, "dataset_id", "seq", "id", account().alias("account"), tags
    )
    post_photos = post_photos.withColumn("file", url_file("url"))
    clustered_photos = lookup_join(post_photos, clusters, FILE_KEY, spread=["seq"])
    reach = clustered_photos.groupBy(*CLUSTER_KEY).agg(
        count_distinct("id").alias("posts"),
        F.min("id").alias("first_post_id"),
        count_distinct("account").alias("authors"),
    )
    top_tags = (
        clustered_photos.select(*CLUSTER_KEY, "id", explode("tags").alias("tag"))
        .filter("tag IS NOT NULL")
        .groupBy(*CLUSTER_KEY, lower("tag").alias("hashtag"))
        .agg(count_distinct("id").alias("tagged"))
        .groupBy(*CLUSTER_KEY)
        .agg(F.min(struct(-col("tagged"), "hashtag"))["hashtag"].alias("top_hashtag"))
    )
    return reach.join(top_tags, CLUSTER_KEY, "left")
