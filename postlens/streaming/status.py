"""Streaming status tracking for running jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from postlens.operators.calls import apply_job_updates
from postlens.operators.catalog import is_finished
from postlens.scale.scratch import materialize
from postlens.scale.skew import lookup_join
from postlens.sources.store import MergedTable, Store, keep_last
from postlens.streaming.queries import AVAILABLE_NOW, Trigger, start_foreach_batch_query

# Number of hash partitions in the log. Must not change for an existing log.
NUM_LOG_PARTITIONS = 64


class StreamingJobStatus:
    """Applies a stream of job updates, which may arrive out of order, to the `datasets` catalog.

    A late announcement (an update that maps a `job_id` to a `date_path`) can reassign earlier
    updates to another dataset, so all updates are logged, hash-partitioned by `date_path`.
    Announcements are also logged separately, hash-partitioned by `dataset_id`.
    The log is append-only, and each micro-batch reads only the partitions it affects.
    """

    def __init__(self, datasets: DataFrame, root: str):
        spark = datasets.sparkSession
        self._datasets = datasets
        self._root = root
        self._log = Store(spark, f"{root}/log")
        self._catalog = MergedTable(spark, f"{root}/catalog", keep_last(["dataset_id"]))

    def start(
        self, updates: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        null_update_id = lit(None).cast("long")
        self._catalog.add(
            self._datasets.withColumn("status_update_id", null_update_id), "initial"
        )
        valid_updates = updates.filter("date_path != ''").drop("received_at")
        return start_foreach_batch_query(
            valid_updates, self._root, trigger, self._apply, self._catalog.has
        )

    def read(self) -> DataFrame:
        """Return the catalog as of the last committed batch, with a `finished` flag for each job."""
        return self._catalog.read().withColumn("finished", is_finished())

    def _apply(self, batch_df: DataFrame, label: str) -> None:
        """Replay the update history of every dataset ever mapped to a `date_path` in the batch."""
        if not self._log.has(label):
            announcements = batch_df.selectExpr(
                "job_id AS dataset_id", "date_path"
            ).dropna()
            with self._log.commit(label) as commit:
                commit.write("calls", batch_df, _log_partition_id("date_path"))
                commit.write(
                    "announcements", announcements, _log_partition_id("dataset_id")
                )

        initial_paths = self._datasets.select("dataset_id", "date_path")
        logged_paths = self._logged("calls", "date_path", batch_df).select(
            "job_id", "date_path"
        )
        path_mappings = _semi_join(initial_paths, "date_path", batch_df).union(
            logged_paths.dropna()
        )
        affected_datasets = materialize(
            _semi_join(self._datasets, "dataset_id", path_mappings)
        )
        paths = self._logged("announcements", "dataset_id", affected_datasets)
        history = self._logged(
            "calls", "date_path", paths.union(affected_datasets[paths.columns])
        )
        self._catalog.add(apply_job_updates(affected_datasets, history), label)

    def _logged(self, table: str, key: str, keys_df: DataFrame) -> DataFrame:
        """Read the rows of a log table whose `key` appears in `keys_df`, pruning other partitions."""
        partition_ids = [
            pid
            for (pid,) in keys_df.select(_log_partition_id(key)).distinct().collect()
        ]
        log_df = (
            self._log.scan(table)
            .filter(col("shelf").isin(partition_ids))
            .drop("commit", "shelf")
        )
        return _semi_join(log_df, key, keys_df)


def _log_partition_id(key: str) -> Column:
    return pmod(xxhash64(key), lit(NUM_LOG_PARTITIONS))


def _semi_join(df: DataFrame, join_key: str, keys_df: DataFrame) -> DataFrame:
    distinct_keys = keys_df.select(join_key).distinct()
    return lookup_join(
        df, distinct_keys, [join_key], "left_semi", spread=df.columns
    ).select(*df.columns)
