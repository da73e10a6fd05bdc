"""Segment authors by audience and activity using k-means clustering."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    least,
    log1p,
    max_by,
    struct,
)

from postlens.functions.posts import account
from postlens.scale.scratch import materialize

NUM_SEGMENTS = 4
_FEATURE_COLUMNS = ["followers", "friends", "statuses"]


def account_profiles(posts: DataFrame) -> DataFrame:
    """Return (account, followers, friends, statuses) from each account's latest valid record.

    A record is valid if all three counts are non-null and non-negative.
    """
    features = [col(f"user.{name}_count").alias(name) for name in _FEATURE_COLUMNS]
    records = posts.select("dataset_id", "seq", account().alias("account"), *features)
    valid_records = records.dropna().filter(least(*_FEATURE_COLUMNS) >= 0)
    latest = max_by(struct(*_FEATURE_COLUMNS), struct("dataset_id", "seq"))
    return (
        valid_records.groupBy("account")
        .agg(latest.alias("last"))
        .select("account", "last.*")
    )


def segment_accounts(
    profiles: DataFrame,
    num_segments: int = NUM_SEGMENTS,
    restarts: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Add a `segment` column, numbered from 0 in order of centroid follower count.

    The features span orders of magnitude, so they are log-transformed. K-means can converge to a
    poor local optimum, so the best of `restarts` runs is used.
    """
    profiles = materialize(profiles)
    log_features = array(*(log1p(name) for name in _FEATURE_COLUMNS))
    points = materialize(profiles.groupBy(log_features.alias("point")).count())
    centroids = [row.point for row in points.take(num_segments + 1)]
    if len(centroids) > num_segments:
        centroids = _fit_best_centroids(
            points, num_segments, range(seed * restarts, (seed + 1) * restarts)
        )

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (log_features[axis] - value) ** 2 for axis, value in enumerate(centroid)
        )

    distances = array(*map(squared_distance, sorted(centroids))).cast("ARRAY<DOUBLE>")
    nearest_index = array_position(distances, array_min(distances)) - 1
    return profiles.withColumn("segment", nearest_index.cast("int"))


def _fit_best_centroids(
    points: DataFrame, num_segments: int, seeds: range
) -> list[list[float]]:
    weighted_points = points.select(array_to_vector("point").alias("features"), "count")

    def fit(seed: int) -> KMeansModel:
        params = {
            "k": num_segments,
            "initSteps": num_segments - 1,
            "maxIter": 100,
            "tol": 1e-3,
        }
        return KMeans(weightCol="count", seed=seed, **params).fit(weighted_points)

    with ThreadPoolExecutor(len(seeds)) as pool:
        best_model = min(
            pool.map(fit, seeds), key=lambda model: model.summary.trainingCost
        )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]
