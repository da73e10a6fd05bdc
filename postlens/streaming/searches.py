"""Search requests applied as filters to a stream of posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from postlens.operators.calls import accepted, judge_requests
from postlens.operators.search import collect_posts
from postlens.scale.scratch import materialize_if_large
from postlens.scale.skew import lookup_join
from postlens.sources.store import Store
from postlens.streaming.queries import AVAILABLE_NOW, Trigger, start_foreach_batch_query


class StreamingSearches:
    """Collects each request's first matches from a stream that arrives in `archive_id` order.

    Each micro-batch commits its matches together with the updated totals. The next batch searches
    only for the remaining number of posts and continues the sequence numbers from those totals.
    """

    def __init__(self, requests: DataFrame, root: str):
        self._requests = requests
        self._root = root
        self._store = Store(requests.sparkSession, f"{root}/collected")

    def start(
        self, archive: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        return start_foreach_batch_query(
            archive, self._root, trigger, self._collect, self._store.has
        )

    def _totals(self) -> DataFrame:
        if self._store.commits():
            return self._store.latest("totals")
        return accepted(judge_requests(self._requests)).selectExpr(
            "request_id",
            "text",
            "requested_count",
            "0L AS collected",
            "bigint(NULL) AS first_archive_id",
            "bigint(NULL) AS last_archive_id",
        )

    def _collect(self, batch_df: DataFrame, label: str) -> None:
        totals = materialize_if_large(self._totals())
        remaining = totals.withColumn(
            "requested_count", expr("requested_count - collected")
        )
        offsets = totals.select("request_id", "collected")
        matches = lookup_join(
            collect_posts(remaining, batch_df), offsets, ["request_id"], spread=["seq"]
        )
        sequenced_matches = matches.withColumn("seq", expr("seq + collected")).drop(
            "collected"
        )

        with self._store.commit(label) as commit:
            commit.write("posts", sequenced_matches)
            batch_totals = (
                commit.read("posts")
                .groupBy("request_id")
                .agg(
                    count("*").alias("added"),
                    F.min("archive_id").alias("first_added"),
                    F.max("archive_id").alias("last_added"),
                )
            )
            updated_totals = totals.join(
                batch_totals, "request_id", "left"
            ).withColumns(
                {
                    "collected": col("collected") + zeroifnull("added"),
                    "first_archive_id": least("first_archive_id", "first_added"),
                    "last_archive_id": greatest("last_archive_id", "last_added"),
                }
            )
            commit.write("totals", updated_totals.select(*totals.columns))

    def posts(self) -> DataFrame:
        """Return the full post records collected so far, with `request_id` and a zero-based `seq`."""
        return self._store.appended("posts")

    def progress(self) -> DataFrame:
        """Return (request_id, collected, first_archive_id, last_archive_id, complete) per request."""
        is_complete = expr("collected >= requested_count")
        return (
            self._totals()
            .withColumn("complete", is_complete)
            .drop("text", "requested_count")
        )
