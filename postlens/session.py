"""SparkSession setup with recommended settings for these jobs. None of them affects results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from postlens.filesystem import LISTING_PARALLELISM_KEY
from postlens.scale.limits import SHUFFLE_PARTITIONS, task_count

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A flow or micro-batch has more distinct stages than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources come from `spark-submit` or `settings`."""
    config = {**RECOMMENDED_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
    for key in (SHUFFLE_PARTITIONS, LISTING_PARALLELISM_KEY):
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, task_count(spark))
    return spark
