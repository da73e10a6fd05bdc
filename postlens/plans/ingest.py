"""Load raw JSON lines into a typed post table."""

from pyspark.sql import DataFrame

from postlens.operators.parsing import (
    accepted_posts,
    check_lines,
    rejected_lines,
    require_all_accepted,
)
from postlens.scale.scratch import materialize, scratch_scope
from postlens.sources.store import DatasetStore


def load_lines(lines: DataFrame, root: str, strict: bool = False) -> DatasetStore:
    """Load (dataset_id, line_no, line) into the tables `posts` and `quarantine` under `root`.

    Every line is written to exactly one of the two. Reloading a dataset overwrites its rows in
    both without affecting other datasets. If `strict`, an invalid line raises `BadLineError` and
    nothing is loaded.
    """
    store = DatasetStore(lines.sparkSession, root)
    with scratch_scope(lines.sparkSession):
        checked_lines = materialize(check_lines(lines))
        if strict:
            require_all_accepted(checked_lines)
        store_checked_lines(
            checked_lines, checked_lines.select("dataset_id").distinct(), store
        )
    return store


def store_checked_lines(
    checked_lines: DataFrame, datasets: DataFrame, store: DatasetStore
) -> None:
    """Overwrite `posts` and `quarantine` for `datasets` with the output of `check_lines`."""
    with store.replace(datasets) as commit:
        commit.write("posts", accepted_posts(checked_lines))
        commit.write("quarantine", rejected_lines(checked_lines))
