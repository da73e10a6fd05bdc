"""Ingest a directory of JSON Lines files, one per collection, and persist posts and summaries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, min_by, struct

from postlens.operators.parsing import check_lines
from postlens.plans.flow import Flow
from postlens.plans.ingest import store_checked_lines
from postlens.plans.summary import (
    ENTITY_COUNT_STEPS,
    LISTING_STEPS,
    RANKED_TABLE_STEPS,
    with_files,
)
from postlens.scale.ordering import with_rank
from postlens.scale.scratch import materialize, scratch_scope
from postlens.scale.skew import lookup_join
from postlens.sources.files import read_plain_files
from postlens.sources.store import DatasetStore, Store


class Collections:
    """Datasets stored under `root` and identified by their source file names."""

    def __init__(self, spark: SparkSession, root: str):
        steps = [
            with_files(step)
            for step in (*LISTING_STEPS, *ENTITY_COUNT_STEPS, *RANKED_TABLE_STEPS)
        ]
        self._spark = spark
        self._names = Store(spark, f"{root}/names")
        self.loaded = DatasetStore(spark, f"{root}/loaded")
        self.results = Flow(spark, f"{root}/results", steps)

    def files(self) -> DataFrame:
        """Return (file, dataset_id) for every file ever loaded."""
        return self._names.appended("files")

    def load(self, path: str) -> None:
        """Load and summarize the files at `path`. Reloading a file overwrites its results."""
        with scratch_scope(self._spark):
            checked_lines = read_plain_files(self._spark, path, decode=check_lines)
            datasets = self._with_ids(
                materialize(checked_lines.select("file").distinct())
            )
            lines = lookup_join(checked_lines, datasets, ["file"], spread=["line_no"])
            store_checked_lines(lines, datasets, self.loaded)
            self.results.run(
                {"datasets": datasets, "posts": self.loaded.read("posts")}, redo=True
            )

    def _with_ids(self, file_names: DataFrame) -> DataFrame:
        """Assign sequential dataset ids to new files and return the ids of all `file_names`."""
        new_files, last_id = file_names, 0
        if self._names.commits():
            new_files = file_names.join(self.files(), "file", "left_anti")
            last_id = self.files().count()
        with self._names.commit("files") as commit:
            ranked = with_rank(new_files, [], ["file"])
            commit.write(
                "files", ranked.selectExpr("file", f"rank + {last_id} AS dataset_id")
            )
        return materialize(self.files().join(file_names, "file", "left_semi"))

    def report(self) -> DataFrame:
        """Summarize saved results per file: line and author counts, top hashtag, mention and retweet."""

        def agg_by_dataset(df: DataFrame, **metrics: Column) -> DataFrame:
            return df.groupBy("dataset_id").agg(
                *(expr.alias(name) for name, expr in metrics.items())
            )

        def most_frequent(column: str) -> Column:
            return F.max(struct("count", column))[column]

        read_result = self.results.read
        row_count = count("*")
        report = self.files()
        for aggregates in (
            agg_by_dataset(
                read_result("post_id_list"),
                num_tweets=row_count,
                last_id=max_by("id_str", "seq"),
            ),
            agg_by_dataset(
                self.loaded.read("quarantine"),
                rejected=row_count,
                first_rejected=F.min("line_no"),
            ),
            agg_by_dataset(
                read_result("follower_counts"),
                authors=row_count,
                followers=F.sum("count"),
            ),
            agg_by_dataset(
                read_result("hashtag_counts"), top_hashtag=most_frequent("hashtag")
            ),
            agg_by_dataset(
                read_result("mention_counts"), top_mention=most_frequent("screen_name")
            ),
            agg_by_dataset(
                read_result("top_retweets"), top_retweet=min_by("tweet_id", "rank")
            ),
        ):
            report = report.join(aggregates, "dataset_id", "left")
        return report.fillna(
            0, ["num_tweets", "rejected", "authors", "followers"]
        ).select(
            *("file", "num_tweets", "rejected", "first_rejected", "last_id"),
            *("authors", "followers", "top_hashtag", "top_mention", "top_retweet"),
        )
