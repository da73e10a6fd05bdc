"""Download dataset photos and track the outcome for each URL.

Each URL is requested once, regardless of how many posts and datasets use it. A photo's file name
is the last segment of its URL; if names collide within a dataset, the content from the
lexicographically greatest URL is stored.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    md5,
    split,
    struct,
    when,
)

from postlens.functions.urls import url_file
from postlens.operators.entities import photos
from postlens.scale.scratch import materialize, materialize_if_large
from postlens.scale.skew import lookup_join, salted_join

# Maps each distinct `url` row to at most one (url, status, content) row; see `sources.web`. An
# unreachable URL has a null status or no row. Evaluating the result sends the requests, so
# callers should evaluate it once and materialize what they need.
Fetcher = Callable[[DataFrame], DataFrame]

FILE_KEY = ["dataset_id", "file"]
OUTCOMES = ["skipped", "unreachable", "refused", "fetched"]
MEDIA_FOLDER = "media/"


def succeeded() -> Column:
    """Return a predicate that is true when `status` indicates a successful download."""
    return col("status") < 400


def photo_requests(posts: DataFrame) -> DataFrame:
    """Return (dataset_id, url, file) for each distinct photo URL in each dataset."""
    return photos(posts, "dataset_id").distinct().withColumn("file", url_file("url"))


def urls_to_fetch(requests: DataFrame) -> DataFrame:
    """Return the distinct URLs from `photo_requests`, excluding those without a file name."""
    return requests.filter("file != ''").select("url").distinct()


def _fetch_responses(requests: DataFrame, fetch: Fetcher) -> DataFrame:
    content = when(succeeded(), coalesce("content", lit(b"")))
    return fetch(urls_to_fetch(requests)).select(
        "url",
        "status",
        md5(content).alias("md5"),
        length(content).cast("long").alias("size"),
        content.alias("content"),
    )


def _outcome() -> Column:
    return (
        when(col("file") == "", "skipped")
        .when(isnull("status"), "unreachable")
        .when(succeeded(), "fetched")
        .otherwise("refused")
    )


def download(
    requests: DataFrame, fetch: Fetcher, keep_content: bool = True
) -> DataFrame:
    """Eagerly fetch each URL once and return (url, status, md5, size, content).

    `md5`, `size` and `content` are null for a failed download.
    """
    downloads = _fetch_responses(requests, fetch)
    return materialize(downloads if keep_content else downloads.drop("content"))


def download_log(requests: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return (dataset_id, url, file, status, outcome, md5, size) per request; see `OUTCOMES`."""
    response_metadata = downloads.drop("content")
    return lookup_join(
        requests, response_metadata, ["url"], "left", spread=["dataset_id"]
    ).select(
        "dataset_id",
        "url",
        "file",
        "status",
        _outcome().alias("outcome"),
        "md5",
        "size",
    )


def download_with_contents(requests: DataFrame, fetch: Fetcher) -> DataFrame:
    """Return the `download_log` with `content`. Evaluation sends the requests, so evaluate it once.

    The content is shuffled only here; all that remains is to resolve file name collisions.
    `rivals` counts the URLs sharing a file name, and is null in the common case of a single URL.
    """
    collisions = (
        requests.groupBy(*FILE_KEY).agg(count("*").alias("rivals")).filter("rivals > 1")
    )
    flagged_requests = materialize_if_large(
        lookup_join(requests, collisions, FILE_KEY, "left", spread=["url"])
    )
    # Use a sort-merge join: Spark estimates response sizes from the URLs and might broadcast them.
    responses = _fetch_responses(requests, fetch).hint("merge")
    with_responses = salted_join(
        flagged_requests, responses, ["url"], "left", spread=["dataset_id"]
    )
    return with_responses.withColumn("outcome", _outcome())


def _filter_fetched(log: DataFrame) -> DataFrame:
    return log.filter("outcome = 'fetched'").drop("status", "outcome")


def failed_downloads(log: DataFrame) -> DataFrame:
    """Return (dataset_id, url, status, reason) for failed or skipped requests."""
    failed = log.filter("outcome != 'fetched'")
    return failed.select("dataset_id", "url", "status", col("outcome").alias("reason"))


def deduplicate_by_file(downloads: DataFrame) -> DataFrame:
    """Deduplicate successful downloads by dataset and file name, keeping the greatest URL."""
    value_columns = [name for name in downloads.columns if name not in FILE_KEY]
    deduplicated = downloads.groupBy(*FILE_KEY).agg(
        max_by(struct(*value_columns), "url").alias("kept")
    )
    return deduplicated.select(*FILE_KEY, "kept.*")


def stored_files(log: DataFrame) -> DataFrame:
    """Return (dataset_id, file, url, md5, size) for each file in each dataset's media store."""
    return deduplicate_by_file(_filter_fetched(log))


def successful_downloads(log: DataFrame) -> DataFrame:
    """Return (dataset_id, url, file, md5, size, stored); `stored` marks the URL kept per file."""
    fetched = _filter_fetched(log)
    stored_urls = fetched.groupBy(*FILE_KEY).agg(F.max("url").alias("stored_url"))
    return lookup_join(fetched, stored_urls, FILE_KEY, spread=["url"]).select(
        "dataset_id", "url", "file", "md5", "size", expr("url = stored_url AS stored")
    )


def file_contents(log: DataFrame, successful: DataFrame) -> DataFrame:
    """Return (dataset_id, file, content) from `download_with_contents` for the files to store."""
    fetched = _filter_fetched(log)
    stored_urls = successful.filter("stored").select("dataset_id", "url")
    resolved_collisions = fetched.filter("rivals IS NOT NULL").join(
        stored_urls, ["dataset_id", "url"], "left_semi"
    )
    return (
        fetched.filter("rivals IS NULL")
        .unionByName(resolved_collisions)
        .select(*FILE_KEY, "content")
    )


def manifest_lines(successful: DataFrame) -> DataFrame:
    """Return (dataset_id, url, line) per successful download, with line '<md5> media/<file>'."""
    line = concat("md5", lit(f" {MEDIA_FOLDER}"), "file")
    return successful.select("dataset_id", "url", line.alias("line"))


def audit_files(files: DataFrame, manifests: DataFrame) -> DataFrame:
    """Reconcile files with manifests, returning (dataset_id, file, listed, md5, size, verdict).

    `verdict` is the first match among 'missing', 'unlisted', 'corrupt' (no manifest entry matches
    the stored file's checksum), 'overwritten' (only some entries match) and 'ok'.
    """
    line_parts = split("line", f" {MEDIA_FOLDER}", 2)
    manifest_entries = manifests.select(
        "dataset_id", get(line_parts, 1).alias("file"), line_parts[0].alias("md5")
    )
    file_checksums = files.select(
        *FILE_KEY,
        md5("content").alias("md5"),
        length("content").cast("long").alias("size"),
    )
    is_stored = isnotnull("size")
    audit_status = (
        when(~is_stored, "missing")
        .when(col("listed") == 0, "unlisted")
        .when(col("agreeing") == 0, "corrupt")
        .when(col("agreeing") < col("listed"), "overwritten")
        .otherwise("ok")
    )
    return (
        file_checksums.unionByName(manifest_entries.dropna(), allowMissingColumns=True)
        .groupBy(*FILE_KEY, "md5")
        .agg(count_if(~is_stored).alias("lines"), F.max("size").alias("size"))
        .groupBy(*FILE_KEY)
        .agg(
            F.sum("lines").alias("listed"),
            F.max(when(is_stored, col("md5"))).alias("md5"),
            F.max("size").alias("size"),
            F.max(when(is_stored, col("lines"))).alias("agreeing"),
        )
        .select(*FILE_KEY, "listed", "md5", "size", audit_status.alias("verdict"))
    )


def fetch_report(datasets: DataFrame, log: DataFrame) -> DataFrame:
    """Return per-dataset totals for photo `urls`, each of the `OUTCOMES`, `files` and `bytes`."""
    outcome = col("outcome")
    totals = log.groupBy("dataset_id").agg(
        count("*").alias("urls"),
        *(count_if(outcome == name).alias(name) for name in OUTCOMES),
        count_distinct(when(outcome == "fetched", col("file"))).alias("files"),
        F.sum("size").alias("bytes"),
    )
    return datasets.select("dataset_id").join(totals, "dataset_id", "left").fillna(0)


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return (md5, copies, datasets, names, first_file, size) for content stored more than once."""
    return (
        files.groupBy("md5")
        .agg(
            count("*").alias("copies"),
            count_distinct("dataset_id").alias("datasets"),
            count_distinct("file").alias("names"),
            F.min("file").alias("first_file"),
            F.min("size").alias("size"),
        )
        .filter("copies > 1")
    )
