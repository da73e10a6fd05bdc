"""Serve full summary pages from saved results, including image matches and a sample preview."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from postlens.jobs import (
    DEFAULT_RUN_TIME,
    open_catalog,
    get_output_path,
    get_photo_fetcher,
)
from postlens.operators.panels import TOP_ENTITIES
from postlens.plans.pages import PAGE_SAMPLE_SIZE, SummaryPages
from postlens.sources.tables import read_table


def _load_summary_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> SummaryPages:
    catalog = open_catalog(spark, data_dir, output_dir)
    return SummaryPages(
        catalog.read(), get_output_path(spark, output_dir, "summary_pages")
    )


def serve_summary_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = TOP_ENTITIES,
    sample_size: int = PAGE_SAMPLE_SIZE,
    seed: int = 0,
    run_time: datetime = DEFAULT_RUN_TIME,
    live: bool = False,
) -> DataFrame:
    """Save the data for every page and return its owner, non-owner and anonymous views."""
    pages = _load_summary_pages(spark, data_dir, output_dir)
    posts = read_table(spark, data_dir, "posts")
    pages.prepare(posts, get_photo_fetcher(spark, data_dir, live), run_time)
    pages.resample(posts, sample_size, seed)
    return pages.as_seen_by_everyone(k)


def summary_page(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    dataset_id: int | None = None,
    date_path: str | None = None,
    viewer: str | None = None,
    k: int = TOP_ENTITIES,
) -> DataFrame:
    """Return a page saved by `serve_summary_pages` for one viewer, by dataset ID or date path."""
    if (dataset_id is None) == (date_path is None):
        raise ValueError("name the dataset by either its id or its folder")
    dataset_key = date_path if dataset_id is None else dataset_id
    return _load_summary_pages(spark, data_dir, output_dir).page(dataset_key, viewer, k)
