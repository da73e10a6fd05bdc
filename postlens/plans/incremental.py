"""Incrementally update stored results from each new delivery (batch) of posts.

Updates are idempotent: each delivery has an ID, and one that was already applied is skipped.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when, zeroifnull

from postlens.functions.perceptual import HASHES
from postlens.operators.authors import AUTHOR_KEY, author_stats
from postlens.operators.catalog import filter_by_datasets
from postlens.operators.clusters import CLUSTER_KEY, match_files
from postlens.operators.entities import ENTITY_KEY, entity_counts, merge_entity_counts
from postlens.operators.images import file_hashes, hash_responses
from postlens.operators.media import (
    FILE_KEY,
    Fetcher,
    deduplicate_by_file,
    photo_requests,
    urls_to_fetch,
)
from postlens.scale.scratch import materialize, materialize_if_large, scratch_scope
from postlens.scale.skew import lookup_join
from postlens.sources.store import MergedTable, Store, keep_last


def _change_type(before_col: str, after_col: str) -> Column:
    change = when(col(before_col) != col(after_col), "updated").otherwise("unchanged")
    return when(isnull(before_col), "inserted").otherwise(change).alias("change")


class EntityCounters:
    """Incremental hashtag, mention and photo counts for all datasets."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = MergedTable(spark, root, merge_entity_counts)

    def add(self, posts: DataFrame, delivery_id: str) -> None:
        self.table.add(entity_counts(posts), delivery_id)

    def changes_since(self, delivery_id: str) -> DataFrame:
        """Return (dataset_id, kind, entity, count_before, count, change) for every counter."""
        previous = self.table.read(after=delivery_id).withColumnRenamed(
            "count", "before"
        )
        joined = self.table.read().join(previous, ENTITY_KEY, "left")
        count_before = zeroifnull("before").alias("count_before")
        return joined.select(
            *ENTITY_KEY, count_before, "count", _change_type("before", "count")
        )


class FollowerCounts:
    """Each author's follower count from their latest row by `seq`, regardless of arrival order."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = MergedTable(spark, root, keep_last(AUTHOR_KEY, by="seq"))

    def add(self, posts: DataFrame, delivery_id: str) -> None:
        latest = author_stats(posts).selectExpr(
            *AUTHOR_KEY, "last_seq AS seq", "followers AS count"
        )
        self.table.add(latest, delivery_id)

    def changes_since(self, delivery_id: str) -> DataFrame:
        """Return (dataset_id, user, seq, count, change) for every author."""
        previous = self.table.read(after=delivery_id).select(
            *AUTHOR_KEY, col("seq").alias("before")
        )
        joined = self.table.read().join(previous, AUTHOR_KEY, "left")
        return joined.select(*AUTHOR_KEY, "seq", "count", _change_type("before", "seq"))


class ImageClusters:
    """Each dataset's stored images with their hashes and clusters.

    No URL is downloaded or hashed twice, and images that were compared before are not compared
    with each other again, unless their cluster lost a member.
    """

    def __init__(self, spark: SparkSession, root: str, fetch: Fetcher):
        self._fetch = fetch
        self._urls = Store(spark, f"{root}/urls")
        self._files = MergedTable(spark, f"{root}/files", keep_last(FILE_KEY))

    def add(self, posts: DataFrame, delivery_id: str) -> None:
        if not self._files.has(delivery_id):
            with scratch_scope(posts.sparkSession):
                self._files.add(self._changed_files(posts, delivery_id), delivery_id)

    def _changed_files(self, posts: DataFrame, delivery_id: str) -> DataFrame:
        """Return the files that the delivery adds, replaces or moves to another cluster."""
        requests = materialize(photo_requests(posts))
        incoming = file_hashes(requests, self._hashes_including(requests, delivery_id))
        incoming = incoming.select(*FILE_KEY, "url", "decoded", *HASHES)
        if not self._files.deliveries():
            return _with_clusters(materialize(incoming), known=None)
        affected_datasets = requests.select("dataset_id").distinct()
        stored = materialize(filter_by_datasets(self._files.read(), affected_datasets))
        files = materialize(
            deduplicate_by_file(incoming.unionByName(stored.drop("cluster_id")))
        )
        return _with_clusters(files, _filter_unaffected_files(stored, files)).subtract(
            stored
        )

    def _hashes_including(self, requests: DataFrame, delivery_id: str) -> DataFrame:
        """Fetch and hash any new URLs, then return the hashes of all successful downloads."""
        if not self._urls.has(delivery_id):
            new_urls = urls_to_fetch(requests)
            if self._urls.commits():
                new_urls = new_urls.join(
                    self._urls.appended("hashes"), "url", "left_anti"
                )
            new_urls = materialize(new_urls)
            with self._urls.commit(delivery_id) as commit:
                commit.write(
                    "hashes",
                    new_urls.join(hash_responses(self._fetch(new_urls)), "url", "left"),
                )
        return self._urls.appended("hashes").filter("decoded IS NOT NULL")

    def clusters(self, after: str | None = None) -> DataFrame:
        """Return (dataset_id, file, cluster_id), either current or as of the delivery `after`."""
        return self._files.read(after).select(*FILE_KEY, "cluster_id").dropna()

    def changes_since(self, delivery_id: str) -> DataFrame:
        """Return (dataset_id, file, cluster_id, previous_cluster_id) for every clustered file."""
        previous = self.clusters(delivery_id).withColumnRenamed(
            "cluster_id", "previous_cluster_id"
        )
        return self.clusters().join(previous, FILE_KEY, "left")


def _with_clusters(files: DataFrame, known: DataFrame | None) -> DataFrame:
    return files.join(
        match_files(files, known=known).drop("cluster_size"), FILE_KEY, "left"
    )


def _filter_unaffected_files(stored: DataFrame, files: DataFrame) -> DataFrame:
    """Return stored files with valid matches: neither they nor any cluster member was replaced."""
    replaced = materialize_if_large(stored.join(files, [*FILE_KEY, "url"], "left_anti"))
    stale_clusters = replaced.select(*CLUSTER_KEY).distinct()
    unchanged = stored.join(replaced, FILE_KEY, "left_anti")
    clustered = unchanged.filter("cluster_id IS NOT NULL")
    unaffected = lookup_join(
        clustered, stale_clusters, CLUSTER_KEY, "left_anti", spread=["file"]
    )
    return materialize(unchanged.filter("cluster_id IS NULL").unionByName(unaffected))
