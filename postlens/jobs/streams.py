"""Streaming jobs. Each processes the Parquet files available in `inbox` and then stops.

Rerun a job with the same `output_dir` to process new files incrementally. To run it continuously,
start its class in `postlens.streaming` with a different trigger.
"""

from pyspark.sql import DataFrame, SparkSession

from postlens.jobs import get_photo_fetcher
from postlens.sources.tables import read_table, stream_table
from postlens.streaming import tables
from postlens.streaming.ingest import StreamingIngest
from postlens.streaming.media import StreamingDownloads
from postlens.streaming.searches import StreamingSearches
from postlens.streaming.status import StreamingJobStatus


def stream_entity_counts(spark: SparkSession, inbox: str, output_dir: str) -> DataFrame:
    """Incrementally update each dataset's hashtag, mention and photo counts."""
    job = tables.StreamingEntityCounts(spark, f"{output_dir}/stream_entity_counts")
    job.start(stream_table(spark, inbox, "posts")).awaitTermination()
    return job.read()


def stream_entity_index(spark: SparkSession, inbox: str, output_dir: str) -> DataFrame:
    """Incrementally update each dataset's post IDs and inverted indexes."""
    job = tables.StreamingEntityIndex(spark, f"{output_dir}/stream_entity_index")
    job.start(stream_table(spark, inbox, "posts")).awaitTermination()
    return job.read()


def stream_author_stats(spark: SparkSession, inbox: str, output_dir: str) -> DataFrame:
    """Update each author's follower count and follow ratio, handling out-of-order posts."""
    job = tables.StreamingAuthorStats(spark, f"{output_dir}/stream_author_stats")
    job.start(stream_table(spark, inbox, "posts")).awaitTermination()
    return job.read().drop("last_seq")


def stream_top_retweets(spark: SparkSession, inbox: str, output_dir: str) -> DataFrame:
    """Incrementally update each dataset's ranking of most retweeted original posts."""
    job = tables.StreamingRetweets(spark, f"{output_dir}/stream_top_retweets")
    job.start(stream_table(spark, inbox, "posts")).awaitTermination()
    return job.top()


def stream_hourly_hashtags(
    spark: SparkSession, inbox: str, output_dir: str
) -> DataFrame:
    """Count hashtags per hour in the archive stream, handling late and duplicate posts."""
    job = tables.StreamingHourlyHashtags(spark, f"{output_dir}/stream_hourly_hashtags")
    job.start(stream_table(spark, inbox, "archive_posts")).awaitTermination()
    return job.read()


def stream_ingest_lines(spark: SparkSession, inbox: str, output_dir: str) -> DataFrame:
    """Stream raw lines into a post table and a quarantine; report progress per dataset."""
    job = StreamingIngest(spark, f"{output_dir}/stream_ingest_lines")
    job.start(stream_table(spark, inbox, "post_lines")).awaitTermination()
    return job.progress()


def stream_fetch_media(
    spark: SparkSession, inbox: str, output_dir: str, data_dir: str, live: bool = False
) -> DataFrame:
    """Download each photo once, when it first appears in a dataset's posts."""
    fetcher = get_photo_fetcher(spark, data_dir, live)
    job = StreamingDownloads(spark, f"{output_dir}/stream_fetch_media", fetcher)
    job.start(stream_table(spark, inbox, "posts")).awaitTermination()
    return job.log().select("dataset_id", "url", "file", "status", "md5")


def stream_collect_datasets(
    spark: SparkSession, inbox: str, output_dir: str, data_dir: str
) -> DataFrame:
    """Collect each search's matches from the archive stream, up to its requested count."""
    requests = read_table(spark, data_dir, "search_requests")
    job = StreamingSearches(requests, f"{output_dir}/stream_collect_datasets")
    job.start(stream_table(spark, inbox, "archive_posts")).awaitTermination()
    return job.progress()


def stream_job_status(
    spark: SparkSession, inbox: str, output_dir: str, data_dir: str
) -> DataFrame:
    """Apply job status updates to the catalog, handling late and duplicate updates."""
    job = StreamingJobStatus(
        read_table(spark, data_dir, "datasets"), f"{output_dir}/stream_job_status"
    )
    job.start(stream_table(spark, inbox, "job_updates")).awaitTermination()
    return job.read().select("dataset_id", "date_path", "status", "finished")
