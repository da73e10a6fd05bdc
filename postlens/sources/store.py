"""Parquet tables with atomic commits.

Restartable jobs need to know which writes completed. Each commit therefore writes to its own
directories, `<root>/<table>/commit=<name>`, and becomes visible when its marker file appears in
`<root>/_commits`. Storage is append-only: partial commits are never read, and rows are superseded
by later versions rather than overwritten. A store supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    lit,
    max_by,
    pmod,
    substring_index,
)
from pyspark.sql.types import StructType

from postlens.filesystem import Location, create_directory_reader
from postlens.scale.skew import lookup_join, get_salt_columns

# Most datasets are small, so one partition each would create millions of tiny files. Consecutive
# IDs share a sorted partition instead, and reads skip other datasets using Parquet statistics.
DATASETS_PER_BLOCK = 64
# ID blocks map to partitions (the `shelf` column) modulo this count. A table's file count therefore
# scales with its size, not with the number of datasets or the gaps between their IDs.
NUM_STORE_PARTITIONS = 32
# The partition that may contain rows from any dataset.
_MIXED_PARTITION = -1


class Commit:
    """An atomic write of any number of tables to a store."""

    def __init__(self, store: "Store", name: str, label: str):
        self._store = store
        self.spark = store.spark
        self.name = name
        self.label = label
        self._schemas: dict[str, dict] = {}

    @property
    def _marker(self) -> Location:
        return self._store.markers / f"{self.name}_{quote(self.label, safe='')}"

    def folder(self, table: str) -> str:
        """Return this commit's directory for a table, or for files in any other format."""
        return f"{self._store.root}/{table}/commit={self.name}"

    def write(
        self, table: str, df: DataFrame, partition_id: Column | None = None
    ) -> None:
        """Write a table, clustered by `partition_id` if given, or by `dataset_id` if present."""
        if partition_id is None and "dataset_id" not in df.columns:
            return self.write_unshuffled(table, df)
        output_df = df.withColumn(
            "shelf",
            (
                _store_partition_id(df.dataset_id)
                if partition_id is None
                else partition_id
            ),
        )
        # Rebalancing yields few files per partition while still splitting large partitions. Small
        # tables need it too: without it, every task writes a file to every partition.
        output_df = output_df.hint("rebalance", "shelf")
        sort_cols = [name for name in ("dataset_id", "seq") if name in df.columns]
        sorted_df = output_df.sortWithinPartitions("shelf", *sort_cols)
        sorted_df.write.partitionBy("shelf").parquet(self.folder(table))
        self._schemas[table] = df.schema.jsonValue()

    def write_unshuffled(self, table: str, df: DataFrame) -> None:
        """Write a table without repartitioning, for rows that are too large to shuffle."""
        df.write.parquet(f"{self.folder(table)}/shelf={_MIXED_PARTITION}")
        self._schemas[table] = df.schema.jsonValue()

    def read(self, table: str) -> DataFrame:
        """Read the rows that this commit wrote to `table`."""
        return self._store.appended(table, [self])

    def schema(self, table: str) -> StructType:
        self._schemas = self._schemas or json.loads(self._marker.read_text())
        return StructType.fromJson(self._schemas[table])

    def seal(self) -> None:
        self._marker.write_text(json.dumps(self._schemas))


def _block_id(dataset_id: Column) -> Column:
    return call_function("div", dataset_id, lit(DATASETS_PER_BLOCK))


def _store_partition_id(dataset_id: Column) -> Column:
    return pmod(_block_id(dataset_id), lit(NUM_STORE_PARTITIONS))


def _commit_number() -> Column:
    """Extract the commit sequence number from the prefix of the `commit` column."""
    return substring_index("commit", "-", 1).cast("long")


class Store:
    """A directory of commits. Commit labels let callers detect replayed deliveries or batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.markers = Location(spark, f"{root}/_commits")

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        markers = (marker.split("_", 1) for marker in self.markers.names())
        return [Commit(self, name, unquote(label)) for name, label in markers]

    def has(self, label: str) -> bool:
        return any(commit.label == label for commit in self.commits())

    @contextmanager
    def commit(self, label: str) -> Iterator[Commit]:
        """Start a commit that becomes visible only if the block exits without an error."""
        commit = Commit(
            self, f"{len(self.commits()):09d}-{uuid.uuid4().hex[:12]}", label
        )
        yield commit
        commit.seal()

    def appended(
        self, table: str, commits: Sequence[Commit] | None = None
    ) -> DataFrame:
        """Read the rows written to `table` by `commits`, or by all commits if omitted."""
        return self.scan(table, commits).drop("commit", "shelf")

    def latest(self, table: str) -> DataFrame:
        """Read the rows written to `table` by the latest commit."""
        return self.appended(table, self.commits()[-1:])

    def scan(self, table: str, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Like `appended`, but include `shelf` and `commit`. Commit names sort chronologically."""
        commits = self.commits() if commits is None else commits
        if not commits:
            raise FileNotFoundError(f"nothing has been committed to {self.root}")
        schema = commits[-1].schema(table).add("commit", "string").add("shelf", "long")
        reader = (
            create_directory_reader(self.spark)
            .schema(schema)
            .option("basePath", f"{self.root}/{table}")
        )
        return reader.parquet(*(commit.folder(table) for commit in commits))


class DatasetStore:
    """A store where each commit fully replaces the datasets it covers, leaving others unchanged."""

    _COVERED = "covered_datasets"

    def __init__(self, spark: SparkSession, root: str):
        self._store = Store(spark, root)

    @contextmanager
    def replace(self, datasets_df: DataFrame, label: str = "load") -> Iterator[Commit]:
        """Start a commit for the given distinct datasets, marking them processed only on success."""
        with self._store.commit(label) as commit:
            yield commit
            covered_df = datasets_df.select(
                col("dataset_id").alias("id"), lit(label).alias("label")
            )
            commit.write(self._COVERED, covered_df)

    def is_empty(self) -> bool:
        return not self._store.commits()

    def history(self) -> DataFrame:
        """Return (dataset_id, label, commit) for every dataset in every commit."""
        return self._store.scan(self._COVERED).selectExpr(
            "id AS dataset_id", "label", "commit"
        )

    def covered(self) -> DataFrame:
        """Return (dataset_id, commit, label) for each dataset's latest commit."""
        latest_aggs = [
            F.max("commit").alias("commit"),
            max_by("label", "commit").alias("label"),
        ]
        return self.history().groupBy("dataset_id").agg(*latest_aggs)

    def pending(self, datasets_df: DataFrame) -> DataFrame:
        """Filter `datasets_df` to the datasets that have not been committed yet."""
        if self.is_empty():
            return datasets_df
        return datasets_df.join(self.history(), "dataset_id", "left_anti")

    def read(self, table: str, dataset_id: int | None = None) -> DataFrame:
        """Read the current rows of all datasets, or of one dataset using partition pruning."""
        commits = self._store.commits()
        df = scanned_df = self._store.scan(table, commits)
        if dataset_id is not None:
            target_id = lit(dataset_id)
            # Legacy stores have one partition per ID block.
            partition_filter = col("shelf").isin(
                _store_partition_id(target_id), _block_id(target_id), _MIXED_PARTITION
            )
            df = df.filter(partition_filter & (df.dataset_id == dataset_id))
        if len(commits) > 1:
            join_keys = ["dataset_id", "commit"]
            superseded_df = self.history().join(self.covered(), join_keys, "left_anti")
            current_df = lookup_join(
                df, superseded_df, join_keys, "left_anti", spread=get_salt_columns(df)
            )
            df = current_df.select(*scanned_df.columns)
        return df.drop("commit", "shelf")

    def folders(self, name: str, as_uri: bool = False) -> DataFrame:
        """Return (dataset_id, folder) for each dataset's current files under `Commit.folder`."""
        root = Location(self._store.spark, self._store.root)
        prefix = lit(f"{root.uri if as_uri else root.path}/{name}/commit=")
        dataset_dir = concat(prefix, "commit", lit("/dataset_id="), "dataset_id")
        return self.covered().select("dataset_id", dataset_dir.alias("folder"))


class MergedTable:
    """A merge-on-read table that is updated in incremental batches.

    `merge` reduces rows to one per key and may use the `commit` column to find the latest. Each
    batch is appended as a delta and merged at read time, so its write cost depends only on its
    own size. Every `fold_every` commits, the table is compacted to bound the read-time work.
    """

    _TABLE = "rows"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        merge: Callable[[DataFrame], DataFrame],
        fold_every: int = 16,
    ):
        self._store = Store(spark, root)
        self._merge = merge
        self._fold_every = fold_every

    def deliveries(self) -> list[str]:
        """Return the names of the batches merged so far, in commit order."""
        return [commit.label.split(" ", 1)[1] for commit in self._store.commits()]

    def has(self, batch_name: str) -> bool:
        return batch_name in self.deliveries()

    def add(self, df: DataFrame, batch_name: str) -> None:
        """Merge a batch idempotently, skipping it if `batch_name` is already committed."""
        if self.has(batch_name):
            return
        active_commits = _commits_since_compaction(self._store.commits())
        should_compact = len(active_commits) >= self._fold_every
        with self._store.commit(
            f"{'fold' if should_compact else 'add'} {batch_name}"
        ) as commit:
            if should_compact:
                existing_df = self._store.scan(self._TABLE, active_commits).drop(
                    "shelf"
                )
                incoming_df = df.withColumn("commit", lit(commit.name))
                df = self._merge(existing_df.unionByName(incoming_df))
            commit.write(self._TABLE, df)

    def read(self, after: str | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot as of the batch named by `after`."""
        commits = self._store.commits()
        if after is not None:
            commits = commits[: self.deliveries().index(after) + 1]
        return self._merge(
            self._store.scan(self._TABLE, _commits_since_compaction(commits)).drop(
                "shelf"
            )
        )


def _commits_since_compaction(commits: list[Commit]) -> list[Commit]:
    compaction_indices = [
        i for i, commit in enumerate(commits) if commit.label.startswith("fold ")
    ]
    return commits[max(compaction_indices, default=0) :]


def keep_last(
    keys: Sequence[str], by: str = "commit"
) -> Callable[[DataFrame], DataFrame]:
    """Return a `merge` function that deduplicates on `keys`, keeping the row with the highest `by`."""

    def deduplicate(df: DataFrame) -> DataFrame:
        value_cols = df.drop(*keys, "commit").columns
        # Order by commit number: a string in the aggregation buffer would force a sort aggregate.
        order_col = _commit_number() if by == "commit" else by
        return df.groupBy(*keys).agg(
            *(max_by(name, order_col).alias(name) for name in value_cols)
        )

    return deduplicate
