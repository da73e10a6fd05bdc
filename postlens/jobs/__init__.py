"""Built-in jobs that run on a directory of input tables.

A job takes `(spark, data_dir, ...)` and returns its result as a DataFrame. Jobs that also write
files or tables take `output_dir` and write to a subdirectory named after the job. If `output_dir`
is omitted, they write to a new scratch directory.
"""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from postlens.operators.media import Fetcher
from postlens.scale.scratch import scratch_path
from postlens.sources.tables import read_table
from postlens.sources.web import http_fetcher, recorded_fetcher

# Default timestamp for summaries. It is fixed so that job results are reproducible;
# the CLI passes the current time.
DEFAULT_RUN_TIME = datetime(2024, 4, 2, tzinfo=UTC)


def get_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for `name` under `output_dir`, or a scratch path if `output_dir` is unset."""
    return f"{output_dir}/{name}" if output_dir else scratch_path(spark, name)


def get_photo_fetcher(
    spark: SparkSession, data_dir: str, live: bool = False
) -> Fetcher:
    """Return an HTTP fetcher if `live`, otherwise one that replays the `media_responses` table."""
    if live:
        return http_fetcher()
    return recorded_fetcher(read_table(spark, data_dir, "media_responses"))
