"""Streaming jobs match their batch equivalents after multiple micro-batches and crash recovery."""

import os
from functools import partial

import pytest

from postlens.jobs import streams
from postlens.operators import media
from postlens.operators.authors import AUTHOR_KEY, author_stats
from postlens.operators.entities import (
    ENTITY_KEY,
    ENTITY_KINDS,
    entity_counts,
    entity_index,
)
from postlens.operators.parsing import accepted_posts, check_lines, rejected_lines
from postlens.operators.search import collect_posts
from postlens.operators.timeline import hourly_hashtags
from postlens.sources.tables import read_table, stream_table
from postlens.streaming import tables
from postlens.streaming.ingest import StreamingIngest
from postlens.streaming.media import StreamingDownloads
from postlens.streaming.status import StreamingJobStatus
from tests.support.rows import (
    BASE_TIMESTAMP,
    dataset,
    create_df,
    post,
    read_rows,
    collect_sorted_rows,
    write_rows,
)
from tests.support.web import CountingFetcher


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def feed(spark, awkward_dir, tmp_path):
    """Stream a full table through a job and return the same table as a batch DataFrame."""

    def run(job, table):
        rows = read_rows(awkward_dir, table)
        batch_size = len(rows) // 3 + 1

        def process_batches(*batch_ids):
            for n in batch_ids:
                write_rows(
                    tmp_path / f"inbox/{n}.parquet",
                    table,
                    rows[n * batch_size :][:batch_size],
                )
                os.utime(tmp_path / f"inbox/{n}.parquet", (n + 1, n + 1))
            job.start(
                stream_table(spark, str(tmp_path / "inbox"), table, 1)
            ).awaitTermination()

        process_batches(0, 1)
        # Simulate a crash: the second batch was written but never committed to the checkpoint.
        for commit_file in (tmp_path / "job/checkpoint/commits").glob("*1*"):
            commit_file.unlink()
        process_batches(2)
        return read_table(spark, awkward_dir, table)

    return run


@pytest.mark.parametrize(
    ("live", "batch"),
    [
        (tables.StreamingEntityCounts, entity_counts),
        (tables.StreamingAuthorStats, author_stats),
        (tables.StreamingHourlyHashtags, hourly_hashtags),
        (
            tables.StreamingEntityIndex,
            lambda posts: entity_index(posts, [*ENTITY_KINDS, "post"]),
        ),
    ],
)
def test_streaming_tables_match_batch(spark, root, feed, live, batch):
    posts = feed(job := live(spark, root), "posts")
    assert collect_sorted_rows(job.read()) == collect_sorted_rows(batch(posts))


def test_streaming_ingest_matches_batch(spark, root, feed):
    validated = check_lines(feed(job := StreamingIngest(spark, root), "post_lines"))
    assert collect_sorted_rows(job.posts()) == collect_sorted_rows(
        accepted_posts(validated)
    )
    assert collect_sorted_rows(job.quarantine()) == collect_sorted_rows(
        rejected_lines(validated)
    )
    assert (
        sum(
            a + r
            for a, r in collect_sorted_rows(job.progress(), "accepted", "rejected")
        )
        == validated.count()
    )


def test_streaming_downloads_match_batch(spark, awkward_dir, root, feed):
    responses = read_table(spark, awkward_dir, "media_responses")
    fetcher = CountingFetcher(responses)
    posts = feed(job := StreamingDownloads(spark, root, fetcher), "posts")

    requests = media.photo_requests(posts).filter("file != ''")
    downloads = media.download(requests, CountingFetcher(responses))
    assert collect_sorted_rows(job.log()) == collect_sorted_rows(
        media.download_log(requests, downloads)
    )
    assert collect_sorted_rows(job.contents()) == collect_sorted_rows(
        downloads.dropna(), "url", "md5", "content"
    )
    assert all(
        fetcher.requested[url] <= count
        for url, count in collect_sorted_rows(requests.groupBy("url").count())
    )


def test_status_batch_reads_only_affected_log_partitions(spark, tmp_path, root):
    job = StreamingJobStatus(
        create_df(spark, "datasets", [dataset(1), dataset(2)]), root
    )

    def process_update(update_id, folder):
        update = (update_id, BASE_TIMESTAMP, None, folder, f"STARTED: step{update_id}")
        write_rows(tmp_path / f"inbox/{update_id}.parquet", "job_updates", [update])
        job.start(
            stream_table(spark, str(tmp_path / "inbox"), "job_updates")
        ).awaitTermination()

    process_update(1, "folder-1")
    # Corrupt the first folder's partition so that the next batch fails if it reads it.
    (part_file,) = (tmp_path / "job/log/calls").rglob("*.parquet")
    part_file.write_bytes(b"not Parquet")
    process_update(2, "folder-2")
    assert collect_sorted_rows(job.read(), "status") == [
        ("STARTED: step1",),
        ("STARTED: step2",),
    ]


def test_empty_input_directory_returns_empty_results(
    spark, awkward_dir, tmp_path, root
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    download_job = partial(streams.stream_fetch_media, data_dir=awkward_dir)
    counts_job = streams.stream_entity_counts
    index_job = streams.stream_entity_index
    for job in (counts_job, index_job, streams.stream_ingest_lines, download_job):
        assert job(spark, str(input_dir), root).isEmpty()


def test_long_stream_matches_batch_after_compaction(spark, awkward_dir, tmp_path, root):
    rows = read_rows(awkward_dir, "posts")
    num_batches = 18
    for n in range(num_batches):
        write_rows(tmp_path / f"inbox/{n}.parquet", "posts", rows[n::num_batches])
    job = tables.StreamingAuthorStats(spark, root)
    job.start(
        stream_table(spark, str(tmp_path / "inbox"), "posts", 1)
    ).awaitTermination()
    assert collect_sorted_rows(job.read()) == collect_sorted_rows(
        author_stats(read_table(spark, awkward_dir, "posts"))
    )
    assert len({file.split("/")[-3] for file in job.read().inputFiles()}) == 2


@pytest.fixture
def shelves_written(spark, tmp_path):
    """Stream one batch of 128 datasets through a job and return each output file's partition."""

    def run(job):
        posts = [
            post(n, tags=["x"], photos=[f"{n}.png"])
            | {"dataset_id": n, "retweet_count": 1}
            for n in range(128)
        ]
        write_rows(tmp_path / "inbox/0.parquet", "posts", posts)
        job.start(
            stream_table(spark, str(tmp_path / "inbox"), "posts")
        ).awaitTermination()
        return sorted(
            file.parent.name for file in tmp_path.glob("job/**/shelf=[0-9]/*.parquet")
        )

    return run


def test_download_batch_writes_one_file_per_partition(spark, root, shelves_written):
    job = StreamingDownloads(
        spark, root, CountingFetcher(create_df(spark, "media_responses", []))
    )
    assert shelves_written(job) == ["shelf=0", "shelf=1"]
    assert job.log().count() == 128


@pytest.mark.parametrize(
    "live",
    [
        tables.StreamingEntityCounts,
        tables.StreamingAuthorStats,
        tables.StreamingRetweets,
    ],
)
def test_upsert_batch_writes_one_file_per_partition(spark, root, shelves_written, live):
    assert shelves_written(live(spark, root)) == ["shelf=0", "shelf=1"]


@pytest.fixture
def scattered_posts(spark, tmp_path):
    """Stream 100 datasets with sparse IDs through a job and return their posts."""

    def run(job):
        posts = [post(n, 1000 * n, tags=["x"], retweet_count=1) for n in range(100)]
        write_rows(tmp_path / "inbox/0.parquet", "posts", posts)
        job.start(
            stream_table(spark, str(tmp_path / "inbox"), "posts")
        ).awaitTermination()
        return create_df(spark, "posts", posts)

    return run


def test_entity_counts_limit_output_files_for_many_datasets(
    spark, root, scattered_posts
):
    posts = scattered_posts(job := tables.StreamingEntityCounts(spark, root))
    assert collect_sorted_rows(job.read()) == collect_sorted_rows(entity_counts(posts))
    assert len(job.read().inputFiles()) <= 32


def test_author_stats_limit_output_files_for_many_datasets(
    spark, root, scattered_posts
):
    posts = scattered_posts(job := tables.StreamingAuthorStats(spark, root))
    assert collect_sorted_rows(job.read()) == collect_sorted_rows(author_stats(posts))
    assert len(job.read().inputFiles()) <= 32


@pytest.fixture
def deliver_posts(spark, tmp_path):
    """Write posts to a new input file, run the job and return the terminated query."""
    input_dir = tmp_path / "inbox"

    def run(job, *posts):
        write_rows(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet", "posts", posts
        )
        query = job.start(stream_table(spark, str(input_dir), "posts"))
        query.awaitTermination()
        return query

    return run


@pytest.mark.parametrize(
    "live",
    [
        tables.StreamingEntityCounts,
        tables.StreamingAuthorStats,
        tables.StreamingRetweets,
    ],
)
def test_mergeable_aggregates_do_not_use_state_store(
    spark, tmp_path, root, deliver_posts, capsys, live
):
    query = deliver_posts(
        job := live(spark, root), post(1, tags=["x"], retweet_count=1)
    )
    assert job.read().count() == 1
    assert not list(tmp_path.glob("job/checkpoint/state/*"))
    query.explain()
    (scan,) = (
        line for line in capsys.readouterr().out.splitlines() if "FileScan" in line
    )
    assert "text#" not in scan


def test_author_stats_handle_late_records_in_each_batch(spark, root, deliver_posts):
    def process_batch(*records):
        posts = (
            post(seq, profile={"followers_count": followers, "friends_count": friends})
            for seq, followers, friends in records
        )
        deliver_posts(job := tables.StreamingAuthorStats(spark, root), *posts)
        return collect_sorted_rows(job.read(), "lines", "followers", "follow_ratio")

    assert process_batch((8, 80, 0)) == [(1, 80, None)]
    assert process_batch((2, 20, 10), (9, None, 10)) == [(3, None, 2.0)]
    assert process_batch((5, 50, 10)) == [(4, None, 5.0)]
    assert process_batch((3, 30, 10), (7, 70, 0)) == [(6, None, 5.0)]


@pytest.mark.parametrize(
    ("live", "batch", "keys"),
    [
        (tables.StreamingEntityCounts, entity_counts, ENTITY_KEY),
        (tables.StreamingAuthorStats, author_stats, AUTHOR_KEY),
    ],
)
def test_stream_resumes_from_state_store_checkpoint(
    spark, root, deliver_posts, live, batch, keys
):
    posts = [post(seq, id=1, tags=["x"], retweet_count=seq) for seq in (2, 1)]
    deliver_posts(tables.StreamingAggregate(spark, root, batch, keys), posts[0])
    deliver_posts(job := live(spark, root), posts[1])
    assert collect_sorted_rows(job.read()) == collect_sorted_rows(
        batch(create_df(spark, "posts", posts))
    )
