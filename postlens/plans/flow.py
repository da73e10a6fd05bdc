"""A resumable pipeline of steps that runs over many datasets.

Each step writes its tables in one atomic commit that records the datasets it covered. A later run
executes a step only for its pending datasets, so completed work is never repeated and partial
writes never appear in the results.
"""

import json
import threading
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit

from postlens.filesystem import Location
from postlens.operators.catalog import FLOW_FINISHED, filter_by_datasets
from postlens.scale.scratch import materialize, scratch_scope
from postlens.scale.skew import lookup_join
from postlens.sources.store import Commit, DatasetStore

# The folder within a commit for the step's exported files, with one subfolder per dataset.
FILES_FOLDER = "files"

# Status callback, invoked with the datasets (dataset_id) and the status they have reached.
Reporter = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class Extract:
    """A table projection shared by several steps. Extracts of inputs are computed once per run."""

    source: str
    select: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Batch:
    """The execution context passed to a step.

    `read` returns a table or extract filtered to the pending datasets, and `files` returns the
    location (dataset_id, folder) of the files exported by an upstream step.
    """

    read: Callable[[str | Extract], DataFrame]
    files: Callable[[str], DataFrame]
    commit: Commit


@dataclass(frozen=True)
class Step:
    """A pipeline step that reads `needs` and writes the table `name` plus those in `also`."""

    name: str
    needs: tuple[str | Extract, ...]
    run: Callable[[Batch], None]
    also: tuple[str, ...] = ()

    @property
    def tables(self) -> tuple[str, ...]:
        return (self.name, *self.also)

    @property
    def sources(self) -> list[str]:
        return [dep.source if isinstance(dep, Extract) else dep for dep in self.needs]


def table_step(
    name: str, operator: Callable[..., DataFrame], *dependencies: str | Extract
) -> Step:
    """Build a step that applies `operator` to its dependencies and writes the result."""

    def run(batch: Batch) -> None:
        batch.commit.write(name, operator(*map(batch.read, dependencies)))

    return Step(name, dependencies, run)


class StatusLog:
    """A log of a flow's start, finish and failure events, stored as one small JSON file each.

    Each event references a roster: the stored list of datasets it applies to.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Location(spark, f"{path}/events")
        self._rosters = f"{path}/rosters"

    def add_roster(self, datasets: DataFrame) -> str:
        roster_id = uuid.uuid4().hex
        datasets.write.parquet(f"{self._rosters}/roster={roster_id}")
        return roster_id

    def record(self, run_number: int, status: str, roster_id: str) -> None:
        now = datetime.now(UTC).isoformat()
        event = {
            "run": run_number,
            "recorded_at": now,
            "status": status,
            "roster": roster_id,
        }
        filename = f"{run_number:06d}-{time.time_ns()}-{status.replace(': ', '-')}.json"
        (self._folder / filename).write_text(json.dumps(event))

    def _last(self) -> dict:
        filenames = self._folder.names()
        return (
            json.loads((self._folder / filenames[-1]).read_text()) if filenames else {}
        )

    def last_status(self) -> str | None:
        return self._last().get("status")

    def next_run(self) -> int:
        return self._last().get("run", 0) + 1

    def read(self) -> DataFrame:
        """Return (run, recorded_at, status, roster) for every event."""
        schema = "run INT, recorded_at TIMESTAMP, status STRING, roster STRING"
        return self._spark.read.schema(schema).json(self._folder.path)

    def by_dataset(self) -> DataFrame:
        """Return (dataset_id, run, recorded_at, status), with one row per event and dataset."""
        rosters = self._spark.read.schema("dataset_id BIGINT, roster STRING").parquet(
            self._rosters
        )
        return lookup_join(
            rosters, self.read(), ["roster"], spread=["dataset_id"]
        ).drop("roster")


class Flow:
    """A pipeline of steps, listed in dependency order, with results stored under `root`."""

    def __init__(self, spark: SparkSession, root: str, steps: Sequence[Step]):
        self._spark = spark
        self._steps = steps
        self._folders = {
            table: f"{root}/{step.name}" for step in steps for table in step.tables
        }
        self.log = StatusLog(spark, f"{root}/status_log")

    def store(self, table: str) -> DatasetStore:
        """Return the store of the step that writes `table`."""
        return DatasetStore(self._spark, self._folders[table])

    def read(self, table: str, dataset_id: int | None = None) -> DataFrame:
        """Read a saved table, optionally filtered to one dataset."""
        return self.store(table).read(table, dataset_id)

    def files(self, table: str) -> DataFrame:
        """Return the location (dataset_id, folder) of the files exported for `table`."""
        return self.store(table).folders(FILES_FOLDER, as_uri=True)

    def run(
        self,
        inputs: Mapping[str, DataFrame],
        concurrency: int = 8,
        redo: bool = False,
        report: Reporter = lambda datasets, status: None,
    ) -> None:
        """Run all pending steps for `inputs["datasets"]`, which has one row per dataset.

        Up to `concurrency` steps submit their Spark jobs at the same time. After a failure no
        further step starts, and the error is raised. `redo` also recomputes completed results.
        `report` is called with each status in order; the last is a failure or `FLOW_FINISHED`.
        """
        with scratch_scope(self._spark):
            run = _Run(self, inputs, redo, report)
            futures: dict[str, Future] = {}
            with ThreadPoolExecutor(concurrency) as pool:
                for step in self._steps:
                    upstream = [
                        futures[table] for table in step.sources if table in futures
                    ]
                    futures |= dict.fromkeys(
                        step.tables, pool.submit(run.attempt, step, upstream)
                    )
            for future in futures.values():
                future.result()
            run.finish()

    def inventory(self, tables: Sequence[str]) -> DataFrame:
        """Return each output's row count and run as (dataset_id, output, records, made_in_run)."""

        def read_entries(table: str) -> DataFrame:
            history = self.store(table).history()
            records = self.read(table).selectExpr(
                "dataset_id", "NULL AS label", "NULL AS commit"
            )
            return history.unionByName(records).withColumn("output", lit(table))

        record_count = count_if(isnull("commit")).alias("records")
        made_in_run = F.max(col("label").cast("int")).alias("made_in_run")
        entries = reduce(DataFrame.union, map(read_entries, tables))
        return entries.groupBy("dataset_id", "output").agg(record_count, made_in_run)


class _Run:
    """The execution state of a single flow run."""

    def __init__(
        self, flow: Flow, inputs: Mapping[str, DataFrame], redo: bool, report: Reporter
    ):
        self._flow = flow
        self._inputs = inputs
        self._redo = redo
        self._report = report
        self._number = flow.log.next_run()
        self._ids = materialize(inputs["datasets"].select("dataset_id"))
        self._failed = threading.Event()
        # Commits that contain exactly this run's datasets and so need no filtering, keyed by table.
        self._exact: dict[str, Commit] = {}
        self._roster_of = cache(flow.log.add_roster)
        self._logging = threading.Lock()
        # Materialize extracts in the run's context so they outlive the first step that reads them.
        self._extract = cache(partial(copy_context().run, self._take))
        self._extracting = threading.Lock()

    def attempt(self, step: Step, upstream: Sequence[Future]) -> None:
        for future in upstream:
            future.result()
        if self._failed.is_set():
            return
        with scratch_scope(self._ids.sparkSession):
            store, pending = self._flow.store(step.name), self._ids
            try:
                if not (self._redo or store.is_empty()):
                    pending = materialize(store.pending(self._ids))
                if pending is self._ids or not pending.isEmpty():
                    self._complete(step, store, pending)
            except BaseException:
                self._announce(pending, f"FAILED: {step.name}", is_failure=True)
                raise

    def finish(self) -> None:
        if self._flow.log.last_status() != FLOW_FINISHED:
            self._flow.log.record(
                self._number, FLOW_FINISHED, self._roster_of(self._ids)
            )
        self._report(self._ids, FLOW_FINISHED)

    def _announce(
        self, datasets: DataFrame, status: str, is_failure: bool = False
    ) -> None:
        with self._logging:
            should_report = not self._failed.is_set()
            if is_failure:
                self._failed.set()
            self._flow.log.record(self._number, status, self._roster_of(datasets))
            if should_report:
                self._report(datasets, status)

    def _take(self, extract: Extract) -> DataFrame:
        return materialize(
            filter_by_datasets(extract.select(self._inputs[extract.source]), self._ids)
        )

    def _complete(self, step: Step, store: DatasetStore, pending: DataFrame) -> None:
        all_pending = pending is self._ids

        def read(table: str | Extract) -> DataFrame:
            if isinstance(table, Extract):
                if table.source not in self._inputs:
                    return table.select(read(table.source))
                with self._extracting:
                    df = self._extract(table)
                return df if all_pending else filter_by_datasets(df, pending)
            if table in self._inputs:
                return filter_by_datasets(self._inputs[table], pending)
            if all_pending and table in self._exact:
                return self._exact[table].read(table)
            return filter_by_datasets(self._flow.read(table), pending)

        self._announce(pending, f"STARTED: {step.name}")
        with store.replace(pending, label=str(self._number)) as commit:
            step.run(Batch(read, self._flow.files, commit))
        if all_pending:
            self._exact.update(dict.fromkeys(step.tables, commit))
        self._announce(pending, f"FINISHED: {step.name}")
