"""File I/O for posts: JSON Lines for full records and flattened CSV for spreadsheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform, when

from postlens.operators.flatten import FLAT_COLUMNS
from postlens.operators.parsing import accepted_posts, check_lines, require_all_accepted
from postlens.schemas import POST_FIELDS
from postlens.sources.files import read_lines, write_csv, write_json_lines

# Header names that legacy consumers of the flat export expect: one misspelled, one duplicated.
LEGACY_HEADERS = {"retweet_id": "reweet_id", "user_screen_name_2": "user_screen_name"}


def write_posts(posts_df: DataFrame, path: str) -> None:
    """Write each dataset as JSON Lines in `seq` order, including only the post fields.

    JSON cannot represent NaN or infinity, so non-finite coordinates are written as null.
    """
    finite_coords = transform(
        "coordinates.coordinates", lambda x: when(F.abs(x) < float("inf"), x)
    )
    sanitized_df = posts_df.withColumn(
        "coordinates", col("coordinates").withField("coordinates", finite_coords)
    )
    write_json_lines(sanitized_df, path, list(POST_FIELDS), order_by="seq")


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read posts from JSON Lines, using the line number within each dataset as `seq`.

    A line that is not a valid post raises `BadLineError`. To quarantine invalid lines instead,
    pass the output of `read_lines` to `plans.ingest.load_lines`.
    """
    parsed_df = read_lines(spark, path, decode=check_lines)
    require_all_accepted(parsed_df)
    return accepted_posts(parsed_df)


def write_flat_csv(flat_df: DataFrame, path: str, legacy_header: bool = False) -> None:
    """Write the output of `flatten_posts` as CSV, partitioned by dataset and sorted by `seq`."""
    write_csv(
        flat_df, path, FLAT_COLUMNS, "seq", LEGACY_HEADERS if legacy_header else None
    )
