"""Steps that download a dataset's photos into a media store and cluster the images.

A media store is the output folder of the `fetch_media` step. It contains the `media_files` table
of file contents, the successful and failed downloads, and each dataset's checksum manifest.
"""

from pyspark.sql import DataFrame

from postlens.operators import media
from postlens.operators.buckets import EXACT_MATCH_CONFIG, MatchConfig
from postlens.operators.clusters import match_files, undecodable_files
from postlens.operators.entities import photo_counts
from postlens.operators.images import hash_stored_files
from postlens.operators.media import Fetcher
from postlens.plans.flow import FILES_FOLDER, Batch, Flow, Step, table_step
from postlens.scale.scratch import materialize, materialize_if_large
from postlens.sources.cluster_lists import write_clusters
from postlens.sources.outputs import WRITERS

HASH_FILES_STEP = table_step("image_hashes", hash_stored_files, "media_files")


def fetch_media_step(fetch: Fetcher) -> Step:
    """Build a step that downloads the photos in `photo_counts` into a media store."""

    def run(batch: Batch) -> None:
        commit = batch.commit
        requests = materialize_if_large(batch.read("photo_counts").drop("count"))
        downloads = materialize(media.download_with_contents(requests, fetch))
        commit.write("fetch_media", media.successful_downloads(downloads))
        commit.write("failed_downloads", media.failed_downloads(downloads))
        successful = commit.read("fetch_media")
        commit.write_unshuffled(
            "media_files", media.file_contents(downloads, successful)
        )
        WRITERS["fetch_media"](successful, commit.folder(FILES_FOLDER))

    return Step(
        "fetch_media", ("photo_counts",), run, also=("media_files", "failed_downloads")
    )


def _match_media(batch: Batch) -> None:
    hashed_files = batch.read("image_hashes")
    commit = batch.commit
    commit.write("match_media", match_files(hashed_files))
    commit.write("undecodable_files", undecodable_files(hashed_files))
    write_clusters(
        commit.read("match_media"), batch.read("datasets"), commit.folder(FILES_FOLDER)
    )


MATCH_MEDIA_STEP = Step(
    "match_media", ("image_hashes",), _match_media, also=("undecodable_files",)
)


def download_photos(
    posts: DataFrame, root: str, fetch: Fetcher, *extra_steps: Step
) -> Flow:
    """Populate the media store under `root` and run `extra_steps` for all datasets in `posts`."""
    steps = [
        table_step("photo_counts", photo_counts, "posts"),
        fetch_media_step(fetch),
        *extra_steps,
    ]
    flow = Flow(posts.sparkSession, root, steps)
    flow.run({"datasets": posts.select("dataset_id").distinct(), "posts": posts})
    return flow


def match_and_export(
    hashed_files: DataFrame, path: str, config: MatchConfig = EXACT_MATCH_CONFIG
) -> DataFrame:
    """Cluster hashed files, saving the `clusters` and the `undecodable` files as JSON."""
    matched = materialize(match_files(hashed_files, config))
    write_clusters(
        matched, hashed_files.select("dataset_id").distinct(), f"{path}/clusters"
    )
    undecodable_files(hashed_files).write.json(f"{path}/undecodable")
    return matched
