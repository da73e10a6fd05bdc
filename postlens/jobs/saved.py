"""Jobs that read the files other jobs wrote to their `output_dir`."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from postlens.sources.saved import read_counts, read_overview

_KEY_COLUMNS = {
    "hashtag_counts": "hashtag",
    "mention_counts": "screen_name",
    "url_counts": "url",
}


def saved_counts(spark: SparkSession, saved_dir: str) -> DataFrame:
    """Read the saved hashtag, mention and URL counts of all datasets into one typed table."""
    tables = (
        read_counts(spark, f"{saved_dir}/{output}", key_column).withColumn(
            "output", lit(output)
        )
        for output, key_column in _KEY_COLUMNS.items()
    )
    return reduce(DataFrame.union, tables).select(
        "dataset_id", "output", "entity", "count"
    )


def saved_overview(spark: SparkSession, saved_dir: str) -> DataFrame:
    """Combine the `dataset_summaries` and `match_media` outputs into an overview of all datasets."""
    summaries_dir = f"{saved_dir}/dataset_summaries"
    clusters_dir = f"{saved_dir}/match_media/clusters"
    return read_overview(spark, summaries_dir, clusters_dir)
