"""Decode images and compute their perceptual hashes in the tasks that read their bytes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, isnull

from postlens.functions.decoding import decode_image
from postlens.operators.media import (
    FILE_KEY,
    Fetcher,
    deduplicate_by_file,
    succeeded,
    urls_to_fetch,
)
from postlens.scale.limits import is_small
from postlens.scale.scratch import materialize
from postlens.scale.skew import lookup_join, force_repartition


def hash_contents(images: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Decode `content` and return `keys`, decoded, format, width, height, error and the hashes."""
    partitioned = force_repartition(images, keys) if is_small(images) else images
    # Use inline() to block predicate pushdown, which would decode each image a second time.
    decoded = partitioned.select(*keys, inline(array(decode_image(images))))
    return decoded.select(
        *keys, isnull("error").alias("decoded"), *decoded.drop(*keys).columns
    )


def hash_responses(responses: DataFrame) -> DataFrame:
    """Apply `hash_contents` to successful `responses`, keyed by `url`. Expects one row per URL."""
    return hash_contents(responses.filter(succeeded()), ["url"])


def file_hashes(requests: DataFrame, url_hashes: DataFrame) -> DataFrame:
    """Look up the `hash_responses` row for each stored file in each dataset."""
    valid_requests = requests.filter("file != ''").select(*FILE_KEY, "url")
    return deduplicate_by_file(
        lookup_join(valid_requests, url_hashes, ["url"], spread=["dataset_id"])
    )


def fetch_file_hashes(requests: DataFrame, fetch: Fetcher) -> DataFrame:
    """Download and hash each URL once, returning `file_hashes` without storing the content."""
    return file_hashes(
        requests, materialize(hash_responses(fetch(urls_to_fetch(requests))))
    )


def hash_stored_files(files: DataFrame) -> DataFrame:
    """Apply `hash_contents` to a media store (dataset_id, file, content)."""
    return hash_contents(files, FILE_KEY)
