"""Jobs that update and query the dataset catalog.

The update jobs share the `<output_dir>/catalog` directory, so their changes are cumulative.
"""

from pyspark.sql import DataFrame, SparkSession

from postlens.jobs import open_catalog
from postlens.operators import catalog as views
from postlens.operators import progress
from postlens.sources.tables import read_table

DEFAULT_TIMEZONE = "America/New_York"


def register_searches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register each valid search request in the catalog as a queued dataset with a new id."""
    catalog = open_catalog(spark, data_dir, output_dir)
    catalog.register(read_table(spark, data_dir, "search_requests"))
    return catalog.read().drop("status_update_id", "accepted_actions")


def apply_job_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each dataset's path and status from the `job_updates` table."""
    catalog = open_catalog(spark, data_dir, output_dir)
    catalog.apply_updates(read_table(spark, data_dir, "job_updates"))
    return catalog.read().select(
        "dataset_id", "date_path", "status", "status_update_id"
    )


def apply_catalog_actions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the publish, unpublish and delete actions requested by dataset owners."""
    catalog = open_catalog(spark, data_dir, output_dir)
    catalog.apply_actions(read_table(spark, data_dir, "catalog_actions"))
    return catalog.read().select(
        "dataset_id", "user", "text", "published", "accepted_actions"
    )


def visible_datasets(
    spark: SparkSession,
    data_dir: str,
    viewer: str | None = None,
    zone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """List the datasets visible to `viewer` (published datasets if omitted), newest first."""
    return views.catalog_views(read_table(spark, data_dir, "datasets"), viewer, zone)


def busiest_owner_listings(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """List datasets visible to the user who owns the most. For admins: includes private rows."""
    owner = views.get_top_owner(read_table(spark, data_dir, "datasets"))
    return visible_datasets(spark, data_dir, owner, zone)


def published_feed(
    spark: SparkSession, data_dir: str, site: str = "http://localhost"
) -> DataFrame:
    """List the published, finished datasets as feed entries, newest first."""
    return views.published_feed(read_table(spark, data_dir, "datasets"), site)


def comparison_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each dataset, count the datasets its owner can compare it with and return the latest."""
    return views.comparison_candidates(read_table(spark, data_dir, "datasets"))


def flow_step_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each step's duration and its failed and unfinished attempts, from `job_updates`."""
    return progress.step_report(
        progress.step_attempts(read_table(spark, data_dir, "job_updates"))
    )
