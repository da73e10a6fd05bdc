"""Process search requests: register datasets, collect their posts and summarise them."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    left,
    lit,
    struct,
    translate,
)

from postlens.functions.posts import AUTHOR
from postlens.functions.times import display_time
from postlens.operators.catalog import FLOW_FINISHED, is_finished
from postlens.operators.search import collect_posts
from postlens.plans.catalog import Catalog
from postlens.plans.flow import Flow, table_step
from postlens.plans.summary import ENTITY_COUNT_STEPS, summaries_step
from postlens.scale.scratch import materialize

FLOW_FAILED = "FAILED: RunFlow"


def _new_date_path() -> Column:
    """Build a folder name from the request minute and the dataset ID, which makes it unique."""
    minute = left(translate(display_time("created", "UTC"), "-: ", ""), lit(12))
    return concat(minute, lit("-id"), "dataset_id")


class Searches:
    """A catalog under `root` whose new datasets are collected from `archive`."""

    def __init__(
        self, datasets: DataFrame, archive: DataFrame, root: str, run_time: datetime
    ):
        def search_archive(pending: DataFrame) -> DataFrame:
            searches = pending.withColumn("request_id", col("dataset_id"))
            return collect_posts(searches, archive).withColumnRenamed(
                "request_id", "dataset_id"
            )

        steps = [
            table_step("posts", search_archive, "datasets"),
            *ENTITY_COUNT_STEPS,
            summaries_step(run_time),
        ]
        self.catalog = Catalog(datasets, f"{root}/catalog")
        self.results = Flow(datasets.sparkSession, f"{root}/results", steps)

    def _registered(self) -> DataFrame:
        return self.catalog.read().filter("request_id IS NOT NULL")

    def serve(self, requests: DataFrame) -> None:
        """Register new requests, then run the flow for all unfinished registered datasets."""
        self.catalog.register(requests)
        unfinished = self._registered().filter(~is_finished())
        pending = materialize(unfinished.withColumn("date_path", _new_date_path()))
        if self.results.log.last_status() == FLOW_FINISHED and pending.isEmpty():
            return
        try:
            self.results.run({"datasets": pending})
        except Exception:
            self.catalog.set_status(pending, FLOW_FAILED)
            raise
        self.catalog.set_status(pending, FLOW_FINISHED)

    def report(self) -> DataFrame:
        """Return the counts, top hashtag, top mention and status of each registered dataset."""

        def aggregate_by_dataset(table: str, *metrics: Column) -> DataFrame:
            return self.results.read(table).groupBy("dataset_id").agg(*metrics)

        def get_most_frequent(column: str) -> Column:
            return F.max(struct("count", column))[column]

        row_count = count("*")
        author_count = count_distinct(AUTHOR)
        metric_dfs = [
            aggregate_by_dataset(
                "posts", row_count.alias("num_tweets"), author_count.alias("authors")
            ),
            aggregate_by_dataset(
                "hashtag_counts",
                row_count.alias("hashtags"),
                get_most_frequent("hashtag").alias("top_hashtag"),
            ),
            aggregate_by_dataset("photo_counts", row_count.alias("photos")),
            aggregate_by_dataset(
                "mention_counts", get_most_frequent("screen_name").alias("top_mention")
            ),
        ]
        report = self._registered().withColumnRenamed("text", "term")
        for metric_df in metric_dfs:
            report = report.join(metric_df, "dataset_id", "left")
        count_cols = ["num_tweets", "authors", "hashtags", "photos"]
        return report.fillna(0, count_cols).select(
            "dataset_id",
            "request_id",
            "term",
            *count_cols,
            "top_hashtag",
            "top_mention",
            "status",
        )
