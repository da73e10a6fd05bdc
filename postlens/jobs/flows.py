"""End-to-end workflows. Rerunning one with the same `output_dir` skips completed work."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from postlens.jobs import (
    DEFAULT_RUN_TIME,
    open_catalog,
    get_output_path,
    get_photo_fetcher,
)
from postlens.operators.catalog import (
    FLOW_FINISHED,
    is_finished,
    is_started,
    published_feed,
)
from postlens.plans.collections import Collections
from postlens.plans.flow import Flow
from postlens.plans.holdings import purge
from postlens.plans.pending import METRIC_COLUMNS, process_pending_datasets
from postlens.plans.searches import Searches
from postlens.plans.summary import ENTITY_STORE_STEP, bundle_steps, summary_steps
from postlens.scale.scratch import materialize
from postlens.sources.bundles import read_members
from postlens.sources.store import DatasetStore
from postlens.sources.tables import read_table

# Outputs included in the summary flow's run report.
SUMMARY_OUTPUTS = (
    "hashtag_counts",
    "url_counts",
    "domain_counts",
    "mention_counts",
    "photo_counts",
    "hashtag_edges",
    "mention_edges",
    "follower_counts",
    "follow_ratios",
    "top_retweets",
    "dataset_summaries",
    "post_id_list",
    "flat_posts_csv",
    "fetch_media",
    "match_media",
    "populate_entity_store",
    "entity_index",
    "photo_matches",
)


def run_summary_flow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    live: bool = False,
) -> DataFrame:
    """Compute, save and bundle all outputs for each started dataset, resuming any partial run.

    Marks these datasets as finished in the stored catalog. Returns the saved record count per
    dataset and output.
    """
    steps = summary_steps(get_photo_fetcher(spark, data_dir, live), run_time)
    flow = Flow(spark, get_output_path(spark, output_dir, "summary_flow"), steps)
    catalog = open_catalog(spark, data_dir, output_dir)
    started = catalog.read().filter(is_started())
    flow.run({"datasets": started, "posts": read_table(spark, data_dir, "posts")})
    if not (
        newly_finished := started.filter(~is_finished()).select("dataset_id")
    ).isEmpty():
        catalog.set_status(newly_finished, FLOW_FINISHED)
    return flow.inventory(SUMMARY_OUTPUTS).drop("made_in_run")


def finish_pending_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    live: bool = False,
) -> DataFrame:
    """Run the summary flow for started but unfinished datasets and update their catalog status.

    Returns every dataset with a `ran` flag, its metrics if it ran, and its feed position.
    """
    steps = summary_steps(get_photo_fetcher(spark, data_dir, live), run_time)
    flow = Flow(spark, get_output_path(spark, output_dir, "summary_flow"), steps)
    catalog = open_catalog(spark, data_dir, output_dir)
    posts, lines = (
        read_table(spark, data_dir, name) for name in ("posts", "post_lines")
    )
    metrics = process_pending_datasets(
        catalog, flow, posts, lines, get_output_path(spark, output_dir, "loaded")
    )

    datasets = catalog.read()
    feed = published_feed(datasets, site="").selectExpr(
        "dataset_id", "position AS feed_position"
    )
    ran = isnotnull("num_tweets").alias("ran")
    report = datasets.join(metrics, "dataset_id", "left").join(
        feed, "dataset_id", "left"
    )
    return report.select("dataset_id", ran, "status", *METRIC_COLUMNS, "feed_position")


def files_to_summary(
    spark: SparkSession, files_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a directory of JSON Lines files, one per collection, and save their summaries."""
    collections = Collections(spark, get_output_path(spark, output_dir, "collections"))
    collections.load(files_dir)
    return collections.report()


def purge_deleted_datasets(
    spark: SparkSession, store_dir: str, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite a store of posts, counters and photos, dropping datasets not in the catalog.

    The new store is written to `<output_dir>/purged_store`; the old one must be deleted manually.
    """
    catalog = open_catalog(spark, data_dir, output_dir).read()
    target_store = DatasetStore(
        spark, get_output_path(spark, output_dir, "purged_store")
    )
    datasets = read_table(spark, data_dir, "datasets")
    report = materialize(
        purge(DatasetStore(spark, store_dir), target_store, catalog, datasets)
    )
    report.write.json(get_output_path(spark, output_dir, "purge_report"))
    return report


def export_bundle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    live: bool = False,
) -> DataFrame:
    """Bundle each finished dataset's derived files and photos, and return the file listing."""
    steps = bundle_steps(get_photo_fetcher(spark, data_dir, live), run_time)
    flow = Flow(spark, get_output_path(spark, output_dir, "export_bundle"), steps)
    finished = read_table(spark, data_dir, "datasets").filter(
        is_started() & is_finished()
    )
    flow.run({"datasets": finished, "posts": read_table(spark, data_dir, "posts")})
    return read_members(flow.read("export_bundle"))


def populate_entity_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each new dataset's counters, post indexes and ID set; return the stored counters."""
    posts = read_table(spark, data_dir, "posts")
    flow = Flow(
        spark, get_output_path(spark, output_dir, "entity_store"), [ENTITY_STORE_STEP]
    )
    flow.run({"datasets": posts.select("dataset_id").distinct(), "posts": posts})
    return flow.read(ENTITY_STORE_STEP.name)


def search_to_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Collect and summarise a dataset for each pending search request."""
    searches = Searches(
        read_table(spark, data_dir, "datasets"),
        read_table(spark, data_dir, "archive_posts"),
        get_output_path(spark, output_dir, "searches"),
        run_time,
    )
    searches.serve(read_table(spark, data_dir, "search_requests"))
    return searches.report()
