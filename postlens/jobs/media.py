"""Jobs that download each dataset's photos.

Responses are read from the `media_responses` table, or fetched from the web if `live` is set.
"""

from pyspark.sql import DataFrame, SparkSession

from postlens.jobs import get_output_path, get_photo_fetcher
from postlens.operators import media
from postlens.plans.flow import FILES_FOLDER
from postlens.plans.media import download_photos
from postlens.scale.scratch import materialize
from postlens.sources.saved import read_stored_lines
from postlens.sources.store import DatasetStore
from postlens.sources.tables import read_table


def fetch_media(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Download and store each dataset's photos, with a checksum manifest and a list of failures.

    The media store is written to `<output_dir>/photos/fetch_media`. Datasets completed by an
    earlier run are skipped.
    """
    posts = read_table(spark, data_dir, "posts")
    photos_dir = get_output_path(spark, output_dir, "photos")
    return download_photos(
        posts, photos_dir, get_photo_fetcher(spark, data_dir, live)
    ).read("fetch_media")


def audit_media_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Verify every photo in a media store against its dataset's manifest (read-only)."""
    files = DatasetStore(spark, store_dir).read("media_files")
    return media.audit_files(files, read_stored_lines(spark, store_dir, FILES_FOLDER))


def _build_download_log(spark: SparkSession, data_dir: str, live: bool) -> DataFrame:
    requests = materialize(media.photo_requests(read_table(spark, data_dir, "posts")))
    downloads = media.download(
        requests, get_photo_fetcher(spark, data_dir, live), keep_content=False
    )
    return media.download_log(requests, downloads)


def media_fetch_report(
    spark: SparkSession, data_dir: str, live: bool = False
) -> DataFrame:
    """Report the number of requested photos and their download outcomes per dataset."""
    datasets = read_table(spark, data_dir, "posts").select("dataset_id").distinct()
    return media.fetch_report(datasets, _build_download_log(spark, data_dir, live))


def media_checksums(
    spark: SparkSession, data_dir: str, live: bool = False
) -> DataFrame:
    """Return each dataset's checksum manifest, with one line per successful download."""
    return media.manifest_lines(
        _build_download_log(spark, data_dir, live).filter("outcome = 'fetched'")
    )


def failed_downloads(
    spark: SparkSession, data_dir: str, live: bool = False
) -> DataFrame:
    """List each dataset's photo URLs that failed to download, with the failure reason."""
    return media.failed_downloads(_build_download_log(spark, data_dir, live))


def identical_media(
    spark: SparkSession, data_dir: str, live: bool = False
) -> DataFrame:
    """Find duplicate files by checksum, within and across datasets."""
    return media.find_duplicate_files(
        media.stored_files(_build_download_log(spark, data_dir, live))
    )
