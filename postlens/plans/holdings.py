"""Store the retained data for each dataset and purge deleted datasets.

The library only deletes data that it created in the same run. A purge therefore writes a new store
that contains no data from purged datasets; the owner is responsible for removing the old store.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit

from postlens.operators.catalog import filter_by_datasets
from postlens.scale.scratch import materialize
from postlens.sources.store import DatasetStore

# The tables of a store: the posts, the entity counters, and the photos with their `content`.
RETAINED_TABLES = ("posts", "counters", "files")


def store_datasets(
    store: DatasetStore, datasets: DataFrame, tables: Mapping[str, DataFrame]
) -> None:
    """Write the `RETAINED_TABLES` for the given datasets."""
    with store.replace(datasets) as commit:
        for name in RETAINED_TABLES:
            commit.write_unshuffled(name, tables[name])


def purge(
    source: DatasetStore,
    target: DatasetStore,
    catalog: DataFrame,
    ever_listed: DataFrame,
) -> DataFrame:
    """Copy the datasets in `catalog` from `source` to `target`, and report on all source datasets.

    A dataset's `outcome` is 'kept', 'deleted' if it is only in `ever_listed`, or else 'orphan'.
    The other columns are its row counts before the purge, `items_after` and photo `bytes_freed`.
    """

    def tag_outcome(datasets: DataFrame, outcome: str) -> DataFrame:
        return datasets.select("dataset_id", lit(outcome).alias(outcome))

    report = materialize(
        source.covered()
        .join(tag_outcome(catalog, "kept"), "dataset_id", "left")
        .join(tag_outcome(ever_listed, "deleted"), "dataset_id", "left")
        .select(
            "dataset_id", coalesce("kept", "deleted", lit("orphan")).alias("outcome")
        )
    )
    retained = report.filter("outcome = 'kept'")
    store_datasets(
        target,
        retained,
        {
            name: filter_by_datasets(source.read(name), retained)
            for name in RETAINED_TABLES
        },
    )

    for name in RETAINED_TABLES:
        size_aggs = [F.sum(length("content"))] if name == "files" else []
        for phase, store in (("before", source), ("after", target)):
            metrics = [
                count("*").alias(f"{name}_{phase}"),
                *(agg.alias(phase) for agg in size_aggs),
            ]
            totals = store.read(name).groupBy("dataset_id").agg(*metrics)
            report = report.join(totals, "dataset_id", "left")
    return report.fillna(0).select(
        "dataset_id",
        "outcome",
        *(f"{name}_before" for name in RETAINED_TABLES),
        sum(col(f"{name}_after") for name in RETAINED_TABLES).alias("items_after"),
        (col("before") - col("after")).alias("bytes_freed"),
    )
