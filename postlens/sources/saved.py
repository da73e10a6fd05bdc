"""Readers for saved results: count files, summaries, cluster lists and image files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, raise_error, regexp_extract

from postlens.operators.clusters import CLUSTER_KEY
from postlens.scale.skew import lookup_join
from postlens.sources.cluster_lists import read_clusters
from postlens.sources.files import file_name, read_csv, read_json_lines
from postlens.sources.store import DatasetStore

_SUMMARY_SCHEMA = "id BIGINT, path STRING, date STRING, num_tweets BIGINT, term STRING"


def read_counts(spark: SparkSession, path: str, entity_col: str) -> DataFrame:
    """Read (dataset_id, entity, count) from CSV files with the header `<entity_col>,count`.

    Entities such as 'null' or '1e5' remain strings. The read fails on a mismatched header or a
    missing or non-integer count.
    """
    null_error = raise_error(lit(f"a count is missing in {path}"))
    return read_csv(spark, path, f"{entity_col} STRING, count BIGINT").select(
        "dataset_id",
        col(entity_col).alias("entity"),
        coalesce("count", null_error).alias("count"),
    )


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """Read saved JSON summaries as (id, path, date, num_tweets, term, dataset_id)."""
    return read_json_lines(spark, path, _SUMMARY_SCHEMA)


def read_overview(
    spark: SparkSession, summaries_path: str, clusters_path: str
) -> DataFrame:
    """Read summaries and add each dataset's `clusters`, `clustered_files` and `largest_cluster`."""
    sizes_df = read_clusters(spark, clusters_path).groupBy(*CLUSTER_KEY).count()
    metrics = {"clusters": count, "clustered_files": F.sum, "largest_cluster": F.max}
    stats_df = sizes_df.groupBy("dataset_id").agg(
        *(agg("count").alias(name) for name, agg in metrics.items())
    )
    overview_df = read_summaries(spark, summaries_path).join(
        stats_df, "dataset_id", "left"
    )
    return overview_df.fillna(0, list(metrics)).select(
        "id", "path", "term", "num_tweets", *metrics
    )


def read_media_files(spark: SparkSession, path: str) -> DataFrame:
    """Read binary files in `dataset_id=<id>` directories as (dataset_id, file, content).

    Like every Spark file source, this skips empty files and names that start with `_` or `.`.
    That is why the library's own media store is a table.
    """
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.select(
        col("dataset_id").cast("long"), file_name().alias("file"), "content"
    )


def read_stored_lines(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read (dataset_id, line) from a store's text output `name` at each dataset's latest commit."""
    text = spark.read.text(f"{root}/{name}", lineSep="\n", recursiveFileLookup=True)
    path_pattern = r"/commit=([^/]+)/dataset_id=([^/]+)/[^/]+$"
    lines_df = text.select(
        regexp_extract("_metadata.file_path", path_pattern, 1).alias("commit"),
        regexp_extract("_metadata.file_path", path_pattern, 2)
        .cast("long")
        .alias("dataset_id"),
        col("value").alias("line"),
    )
    latest_commits = DatasetStore(spark, root).covered()
    join_keys = ["dataset_id", "commit"]
    return lookup_join(
        lines_df, latest_commits, join_keys, "left_semi", spread=["line"]
    ).drop("commit")
