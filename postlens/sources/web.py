"""Photo fetchers backed by live HTTP requests or recorded responses."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from postlens.operators.media import Fetcher
from postlens.scale.skew import force_repartition

try:
    import requests
except ImportError:
    requests = None

_RESPONSE_SCHEMA = pa.schema(
    [("url", pa.string()), ("status", pa.int32()), ("content", pa.binary())]
)


def recorded_fetcher(responses: DataFrame) -> Fetcher:
    """Return a fetcher that replays recorded responses. Rows with the same URL must be identical."""
    unique_responses = responses.select(*_RESPONSE_SCHEMA.names).dropDuplicates(["url"])
    return lambda urls: unique_responses.join(urls, "url", "left_semi")


def http_fetcher(
    timeout_seconds: float = 30,
    connections: int | None = None,
    new_session: Callable[[], "requests.Session"] | None = None,
) -> Fetcher:
    """Return a fetcher that downloads over HTTP on the executors, with one pooled session per task.

    `connections` sets the number of tasks, which limits the load on the image hosts.
    `new_session` is a session factory for configuring proxies, headers and retries.
    """
    if requests is None:
        raise ImportError("live downloads need the optional package 'requests'")

    def download_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with (new_session or requests.Session)() as session:
            for batch in batches:
                for url in batch["url"].to_pylist():
                    try:
                        response = session.get(url, timeout=timeout_seconds)
                        status, content = response.status_code, response.content
                    except (requests.RequestException, ValueError):
                        status, content = None, None
                    yield pa.record_batch(
                        [[url], [status], [content]], _RESPONSE_SCHEMA
                    )

    def fetch(urls: DataFrame) -> DataFrame:
        partitioned_urls = force_repartition(urls, ["url"], connections)
        return partitioned_urls.mapInArrow(
            download_partition, "url STRING, status INT, content BINARY"
        )

    return fetch
