"""Near-duplicate detection and clustering for downloaded photos.

Two images match if the Hamming distance between their hashes is at most `max_distance`. Jobs with
the same `output_dir` reuse the photos that `fetch_media` stored there and hash each only once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from postlens.functions.perceptual import HASHES
from postlens.jobs import get_output_path, get_photo_fetcher
from postlens.operators import clusters, similarity
from postlens.operators.buckets import MATCH_DISTANCE, MatchConfig
from postlens.operators.entities import photo_counts
from postlens.operators.images import (
    fetch_file_hashes,
    hash_responses,
    hash_stored_files,
)
from postlens.operators.media import FILE_KEY, photo_requests
from postlens.plans.media import HASH_FILES_STEP, download_photos, match_and_export
from postlens.scale.scratch import materialize
from postlens.sources.saved import read_media_files
from postlens.sources.store import DatasetStore
from postlens.sources.tables import read_table

# Probability that a cross-dataset search finds a pair whose distance equals the threshold.
DEFAULT_RECALL = 0.95


def image_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every downloaded image and compute its three perceptual hashes."""
    hashes = hash_responses(read_table(spark, data_dir, "media_responses"))
    return hashes.drop("format", "error").distinct()


def _load_or_compute_hashes(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    posts = read_table(spark, data_dir, "posts")
    photos_dir = get_output_path(spark, output_dir, "photos")
    flow = download_photos(
        posts, photos_dir, get_photo_fetcher(spark, data_dir), HASH_FILES_STEP
    )
    return flow.read(HASH_FILES_STEP.name)


def _get_file_hashes(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    """Return photo hashes. Without `output_dir`, photos are hashed on download and not stored."""
    if output_dir:
        return _load_or_compute_hashes(spark, data_dir, output_dir)
    requests = materialize(photo_requests(read_table(spark, data_dir, "posts")))
    return fetch_file_hashes(requests, get_photo_fetcher(spark, data_dir))


def _cluster_images(
    spark: SparkSession, data_dir: str, output_dir: str | None, max_distance: int
) -> DataFrame:
    return clusters.match_files(
        _get_file_hashes(spark, data_dir, output_dir), MatchConfig(max_distance)
    )


def _members(
    spark: SparkSession, data_dir: str, output_dir: str | None, max_distance: int
) -> DataFrame:
    counts = photo_counts(read_table(spark, data_dir, "posts"))
    return clusters.cluster_members(
        _cluster_images(spark, data_dir, output_dir, max_distance), counts
    )


def image_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_distance: int = MATCH_DISTANCE,
) -> DataFrame:
    """Find every pair of near-duplicate images within each dataset."""
    images = clusters.dataset_images(_get_file_hashes(spark, data_dir, output_dir))
    pairs = similarity.image_pairs(images, MatchConfig(max_distance))
    return pairs.withColumnsRenamed(
        {"scope": "dataset_id", "name_a": "file_a", "name_b": "file_b"}
    )


def image_threshold_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each dataset's matches across a range of distance thresholds, to help choose one."""
    images = clusters.dataset_images(_get_file_hashes(spark, data_dir, output_dir))
    return similarity.threshold_sweep(images).withColumnRenamed("scope", "dataset_id")


def match_media(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_distance: int = MATCH_DISTANCE,
) -> DataFrame:
    """Group each dataset's stored images into near-duplicate clusters.

    Missing photos are downloaded first. Clusters are saved as JSON lists of file names, and files
    that cannot be decoded are listed with the error.
    """
    hashes = _load_or_compute_hashes(spark, data_dir, output_dir)
    path = get_output_path(spark, output_dir, "match_media")
    return match_and_export(hashes, path, MatchConfig(max_distance))


def match_media_store(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    max_distance: int = MATCH_DISTANCE,
) -> DataFrame:
    """Cluster an existing media store like `match_media`, adding each file's format and hashes."""
    hashes = materialize(
        hash_stored_files(DatasetStore(spark, store_dir).read("media_files"))
    )
    path = get_output_path(spark, output_dir, "match_media")
    matches = match_and_export(hashes, path, MatchConfig(max_distance))
    return hashes.join(matches, FILE_KEY, "left").drop(
        "decoded", "error", "cluster_size"
    )


def match_image_files(
    spark: SparkSession, media_dir: str, max_distance: int = MATCH_DISTANCE
) -> DataFrame:
    """Cluster standalone image files stored in one directory per dataset."""
    hashes = hash_stored_files(read_media_files(spark, media_dir))
    return clusters.match_files(hashes, MatchConfig(max_distance))


def photo_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_distance: int = MATCH_DISTANCE,
) -> DataFrame:
    """Build a lookup table from each photo to all its near-duplicates."""
    return clusters.photo_matches(
        _cluster_images(spark, data_dir, output_dir, max_distance)
    )


def cluster_members_ranked(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_distance: int = MATCH_DISTANCE,
) -> DataFrame:
    """Rank each image cluster's members by usage count; the first is its representative."""
    return clusters.rank_members(_members(spark, data_dir, output_dir, max_distance))


def cluster_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_distance: int = MATCH_DISTANCE,
) -> DataFrame:
    """Return each image cluster's total usage count and most used member."""
    return clusters.cluster_summary(_members(spark, data_dir, output_dir, max_distance))


def image_cluster_reach(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_distance: int = MATCH_DISTANCE,
) -> DataFrame:
    """Report each image cluster's reach: its posts, authors and top hashtag."""
    posts = read_table(spark, data_dir, "posts")
    return clusters.cluster_reach(
        _cluster_images(spark, data_dir, output_dir, max_distance), posts
    )


def _load_all_image_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = image_hashes(spark, data_dir).filter("decoded")
    return decoded.select(lit(0).alias("scope"), col("url").alias("name"), *HASHES)


def approx_image_pairs(
    spark: SparkSession, data_dir: str, recall: float = DEFAULT_RECALL, seed: int = 0
) -> DataFrame:
    """Run an approximate near-duplicate search over all downloads, deduplicated by signature."""
    signatures = similarity.signatures(_load_all_image_hashes(spark, data_dir))
    pairs = similarity.signature_pairs(
        signatures, MatchConfig(recall=recall, seed=seed)
    )
    return pairs.selectExpr(
        "greatest(name_a, name_b) AS url_a",
        "least(name_a, name_b) AS url_b",
        "distance",
    )


def approx_image_clusters(
    spark: SparkSession, data_dir: str, recall: float = DEFAULT_RECALL, seed: int = 0
) -> DataFrame:
    """Cluster images across datasets by approximate matching; a missed pair may split a cluster."""
    images = materialize(_load_all_image_hashes(spark, data_dir))
    assignments = similarity.image_clusters(
        images, MatchConfig(recall=recall, seed=seed)
    )
    return images.join(assignments, ["scope", "name"], "left").selectExpr(
        "name AS url",
        "coalesce(cluster_id, name) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )
