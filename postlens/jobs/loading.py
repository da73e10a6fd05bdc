"""Ingestion jobs that validate and load raw lines, and collect posts from the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postlens.functions.posts import AUTHOR, HASHTAGS
from postlens.jobs import get_output_path
from postlens.operators import parsing, search
from postlens.operators.calls import accepted, judge_requests
from postlens.operators.flatten import flatten_posts
from postlens.plans.ingest import load_lines
from postlens.scale.scratch import materialize
from postlens.sources.files import write_json_lines
from postlens.sources.posts import read_posts, write_flat_csv, write_posts
from postlens.sources.tables import read_table


def validate_post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dataset's raw lines that are invalid or missing fields the summaries need."""
    return parsing.verdict_counts(
        parsing.check_lines(read_table(spark, data_dir, "post_lines"))
    )


def ingest_post_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load raw lines into a typed post table and a quarantine; return the posts' main fields."""
    lines = read_table(spark, data_dir, "post_lines")
    store = load_lines(
        lines, get_output_path(spark, output_dir, "ingest_post_lines"), strict
    )
    return store.read("posts").select(
        "dataset_id",
        "seq",
        "id",
        "id_str",
        "created_at",
        "text",
        AUTHOR,
        "user.followers_count",
        col("retweeted_status.id_str").alias("retweet_id"),
        col(HASHTAGS).alias("hashtags"),
    )


def convert_lines_to_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    legacy_header: bool = False,
) -> DataFrame:
    """Convert raw lines directly to flat CSV, and save rejected lines with the rejection reason."""
    path = get_output_path(spark, output_dir, "convert_lines_to_csv")
    validated = materialize(
        parsing.check_lines(read_table(spark, data_dir, "post_lines"))
    )
    flat_posts = flatten_posts(parsing.accepted_posts(validated))
    write_flat_csv(flat_posts, f"{path}/csv", legacy_header)
    rejected = parsing.rejected_lines(validated)
    write_json_lines(
        rejected, f"{path}/rejected", ["line_no", "verdict", "line"], "line_no"
    )
    return flat_posts.withColumnRenamed("seq", "line_no")


def post_files_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each dataset as JSON Lines and read it back, deriving positions from line order."""
    path = get_output_path(spark, output_dir, "post_files")
    write_posts(read_table(spark, data_dir, "posts"), path)
    position = col("seq").alias("position")
    hashtags = col(HASHTAGS).alias("hashtags")
    return read_posts(spark, path).select(
        "dataset_id", position, "id", "text", AUTHOR, hashtags
    )


def collect_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Collect the first matching archive posts for each search request.

    Full posts are saved as JSON Lines, one dataset per request, with the request ID as dataset ID.
    """
    searches = accepted(judge_requests(read_table(spark, data_dir, "search_requests")))
    archive = read_table(spark, data_dir, "archive_posts")
    posts = materialize(search.collect_posts(searches, archive))
    path = get_output_path(spark, output_dir, "collect_datasets")
    write_posts(posts.withColumnRenamed("request_id", "dataset_id"), path)
    return posts.select("request_id", "seq", "archive_id", "id_str")


def rehydrate_post_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rehydrate each dataset's post IDs from the archive, flagging posts no longer available."""
    archive = read_table(spark, data_dir, "archive_posts")
    main_fields = archive.select(
        "id_str", "archive_id", AUTHOR, "text", "retweet_count"
    )
    return search.rehydrate(read_table(spark, data_dir, "posts"), main_fields)
