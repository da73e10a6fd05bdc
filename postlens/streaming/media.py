"""Streaming photo downloads for incoming posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postlens.operators.media import (
    Fetcher,
    download,
    download_log,
    photo_requests,
    succeeded,
)
from postlens.scale.scratch import materialize
from postlens.sources.store import Store
from postlens.streaming.queries import AVAILABLE_NOW, Trigger, start_foreach_batch_query

_RESPONSE_SCHEMA = "url STRING, status INT, md5 STRING, size BIGINT, content BINARY"
_LOG_SCHEMA = """dataset_id BIGINT, url STRING, file STRING, status INT, outcome STRING, md5 STRING,
    size BIGINT"""


class StreamingDownloads:
    """Requests each photo URL once per dataset, when the URL first appears in that dataset."""

    def __init__(self, spark: SparkSession, root: str, fetch: Fetcher):
        self._root = root
        self._fetch = fetch
        self._store = Store(spark, f"{root}/downloads")

    def start(
        self, posts: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        new_requests = photo_requests(posts).filter("file != ''")
        return start_foreach_batch_query(
            new_requests, self._root, trigger, self._download, self._store.has
        )

    def _download(self, batch_df: DataFrame, label: str) -> None:
        requests = materialize(batch_df)
        downloads = download(requests, self._fetch)
        with self._store.commit(label) as commit:
            commit.write("responses", downloads)
            commit.write("log", download_log(requests, downloads))

    def _read(self, table: str, schema: str) -> DataFrame:
        if not self._store.commits():
            return self._store.spark.createDataFrame([], schema)
        return self._store.appended(table)

    def log(self) -> DataFrame:
        """Return the `download_log` rows written so far, including failures."""
        return self._read("log", _LOG_SCHEMA)

    def contents(self) -> DataFrame:
        """Return (url, md5, content) for successful downloads. Join to the log on `url` and `md5`."""
        successful_responses = self._read("responses", _RESPONSE_SCHEMA).filter(
            succeeded()
        )
        return successful_responses.select("url", "md5", "content").dropDuplicates(
            ["url", "md5"]
        )
