"""Run a flow for the catalog's started but unfinished datasets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from postlens.operators.catalog import is_finished, is_started, filter_by_datasets
from postlens.plans.catalog import Catalog
from postlens.plans.flow import Flow
from postlens.plans.ingest import load_lines
from postlens.scale.scratch import materialize

METRIC_COLUMNS = ["num_tweets", "rejected", "hashtags", "clustered_files"]


def process_pending_datasets(
    catalog: Catalog,
    flow: Flow,
    posts: DataFrame,
    raw_lines: DataFrame,
    ingest_root: str,
) -> DataFrame:
    """Run `flow` for the pending datasets and return `dataset_id` and `METRIC_COLUMNS` for each.

    A dataset without posts is first loaded from its raw lines into `ingest_root`. Dataset statuses
    in the catalog are updated whenever a step starts, finishes or fails.
    """
    pending = materialize(catalog.read().filter(is_started() & ~is_finished()))
    datasets = pending.select("dataset_id")
    if pending.isEmpty():
        return datasets.withColumns(dict.fromkeys(METRIC_COLUMNS, lit(0).cast("long")))

    ids_to_load = materialize(
        datasets.join(posts.select("dataset_id").distinct(), "dataset_id", "left_anti")
    )
    ingest_store = load_lines(filter_by_datasets(raw_lines, ids_to_load), ingest_root)
    all_posts = posts.unionByName(
        filter_by_datasets(ingest_store.read("posts"), ids_to_load)
    )
    flow.run({"datasets": pending, "posts": all_posts}, report=catalog.set_status)

    def compute_metric(
        df: DataFrame, name: str, metric: Column = count("*")
    ) -> DataFrame:
        return df.groupBy("dataset_id").agg(metric.alias(name))

    for totals in (
        compute_metric(
            flow.read("dataset_summaries"), "num_tweets", F.sum("num_tweets")
        ),
        compute_metric(
            filter_by_datasets(ingest_store.read("quarantine"), ids_to_load), "rejected"
        ),
        compute_metric(flow.read("hashtag_counts"), "hashtags"),
        compute_metric(flow.read("match_media"), "clustered_files"),
    ):
        datasets = datasets.join(totals, "dataset_id", "left")
    return datasets.fillna(0)
