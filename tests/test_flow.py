"""Tests for the summary flow, its export bundles, and resuming after a failure."""

import csv
import io
import json
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from postlens.jobs import DEFAULT_RUN_TIME, get_photo_fetcher
from postlens.jobs.flows import export_bundle, run_summary_flow
from postlens.jobs.sql import load_sql
from postlens.operators.entities import hashtag_counts
from postlens.operators.flatten import FLAT_COLUMNS, flatten_posts
from postlens.plans.flow import Flow
from postlens.plans.summary import ENTITY_COUNT_STEPS, resolve_steps, summary_steps
from postlens.sources.tables import read_table
from tests.support import naive
from tests.support.rows import (
    read_csv_records,
    list_part_files,
    create_df,
    post,
    read_rows,
    collect_sorted_rows,
    get_file_mtimes,
)
from tests.support.sql import run_sql
from tests.support.web import CountingFetcher

STARTED = [1, 2, 3, 6, 7, 8, 10]
FINISHED = [1, 3, 7, 8, 10]
CSV_QUERY_NAMES = {
    "count-hashtags.csv": "hashtag_counts",
    "count-urls.csv": "url_counts",
    "count-domains.csv": "domain_counts",
    "count-mentions.csv": "mention_counts",
    "count-media.csv": "photo_counts",
    "count-followers.csv": "follower_counts",
    "edgelist-hashtags.csv": "hashtag_edges",
    "edgelist-mentions.csv": "mention_edges",
}
BUNDLE_MEMBERS = [
    *CSV_QUERY_NAMES,
    "follow-ratio.csv",
    "retweets.csv",
    "tweets.csv",
    "sample.csv",
    "tweet-ids.txt",
]
BUNDLE_MEMBERS += ["summary.json", "media-graph.json", "media-checksums-md5.txt"]


def query_rows(query_name, data_dir):
    return run_sql(load_sql(query_name), data_dir).to_pylist()


def read_bundle(output_dir, dataset_id) -> dict[str, list[bytes]]:
    """Return the ordered part file contents of each member of a dataset's bundle, except media."""
    (bundle_dir,) = Path(output_dir).glob(f"**/bundles/*/dataset_id={dataset_id}/*")
    members = (member for member in bundle_dir.iterdir() if member.name != "media")
    return {
        member.name: [part.read_bytes() for part in list_part_files(member)]
        for member in members
    }


def records(parts: list[bytes]) -> list[dict]:
    return [
        row
        for part in parts
        for row in csv.DictReader(io.StringIO(part.decode(), newline=""))
    ]


@pytest.fixture(scope="module")
def finished_run(spark, awkward_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("flow")
    inventory = collect_sorted_rows(
        run_summary_flow(spark, awkward_dir, str(output_dir))
    )
    steps = summary_steps(get_photo_fetcher(spark, awkward_dir), DEFAULT_RUN_TIME)
    return output_dir, inventory, Flow(spark, f"{output_dir}/summary_flow", steps)


def test_each_step_logs_status_and_bundle_export_runs_last(finished_run):
    log = [
        status
        for _, status in collect_sorted_rows(
            finished_run[2].log.read(), "recorded_at", "status"
        )
    ]
    assert log[-3:] == [
        "STARTED: export_bundle",
        "FINISHED: export_bundle",
        "FINISHED: RunFlow",
    ]
    assert Counter(status.split(":")[0] for status in log) == {
        "STARTED": 21,
        "FINISHED": 22,
    }
    by_dataset = collect_sorted_rows(
        finished_run[2].log.by_dataset(), "dataset_id", "status"
    )
    assert by_dataset == [
        (dataset_id, status) for dataset_id in STARTED for status in sorted(log)
    ]


def test_read_filters_by_dataset_id(spark, awkward_dir, finished_run):
    expected = hashtag_counts(
        read_table(spark, awkward_dir, "posts").filter("dataset_id = 2")
    )
    assert collect_sorted_rows(
        finished_run[2].read("hashtag_counts", dataset_id=2)
    ) == collect_sorted_rows(expected)


def test_rerun_is_idempotent(spark, awkward_dir, finished_run):
    output_dir, inventory, _ = finished_run
    mtimes_before = get_file_mtimes(output_dir)
    assert (
        collect_sorted_rows(run_summary_flow(spark, awkward_dir, str(output_dir)))
        == inventory
    )
    assert get_file_mtimes(output_dir) == mtimes_before


def test_empty_dataset_has_complete_bundle(finished_run):
    bundle = read_bundle(finished_run[0], 8)
    assert sorted(bundle) == sorted(BUNDLE_MEMBERS)
    assert bundle["count-media.csv"] == [b"url,file,count\n"]
    assert bundle["sample.csv"] == [",".join(FLAT_COLUMNS).encode() + b"\n"]
    assert (bundle["tweet-ids.txt"], bundle["media-graph.json"]) == ([b""], [b"[]\n"])
    summary = json.loads(bundle["summary.json"][0])
    assert summary.items() > {"id": 8, "path": "folder-8", "num_tweets": 0}.items()


def check_bundle_contents(bundle, data_dir):
    def query_expected(name):
        return [row for row in query_rows(name, data_dir) if row.pop("dataset_id") == 1]

    assert sorted(bundle) == sorted(BUNDLE_MEMBERS)
    for member, name in CSV_QUERY_NAMES.items():
        expected_records = [
            {k: "" if v is None else str(v) for k, v in row.items()}
            for row in query_expected(name)
        ]
        assert sorted(records(bundle[member]), key=str) == sorted(
            expected_records, key=str
        )
    expected_ids = [
        row["id_str"]
        for row in sorted(
            query_expected("post_id_list"), key=lambda row: row["position"]
        )
    ]
    assert b"".join(bundle["tweet-ids.txt"]).decode().split() == expected_ids
    assert [row["id"] for row in records(bundle["tweets.csv"])] == expected_ids
    top_retweets = sorted(query_expected("top_retweets"), key=lambda row: row["rank"])
    retweet_ids = [row["tweet_id"] for row in records(bundle["retweets.csv"])]
    assert retweet_ids == [row["tweet_id"] for row in top_retweets]

    clusters = json.loads(b"".join(bundle["media-graph.json"]))
    assert sorted(clusters) == sorted(
        sorted(c) for d, c in naive.dataset_clusters(data_dir) if d == 1
    )
    downloads = query_expected("fetch_media")
    manifest = b"".join(bundle["media-checksums-md5.txt"]).decode().splitlines()
    assert sorted(manifest) == sorted(
        f"{row['md5']} media/{row['file']}" for row in downloads
    )


def test_bundle_matches_expected_rows_for_its_dataset(awkward_dir, finished_run):
    check_bundle_contents(read_bundle(finished_run[0], 1), awkward_dir)


def test_multipart_bundle_matches_expected_rows(
    spark, awkward_dir, tmp_path, split_plans
):
    actual = collect_sorted_rows(
        export_bundle(spark, awkward_dir, str(tmp_path / "with space"))
    )
    date_paths = {
        row["dataset_id"]: row["date_path"]
        for row in read_rows(awkward_dir, "datasets")
    }
    expected = [
        (d, f"{date_paths[d]}/{member}", None)
        for d in FINISHED
        for member in BUNDLE_MEMBERS
    ]
    expected += [
        (d, f"{date_paths[d]}/media/{row['file']}", row["md5"])
        for row in query_rows("fetch_media", awkward_dir)
        if row["stored"] and (d := row["dataset_id"]) in FINISHED
    ]
    assert actual == sorted(expected)
    assert len(read_bundle(tmp_path, 1)["tweets.csv"]) > 1
    check_bundle_contents(read_bundle(tmp_path, 1), awkward_dir)


def test_flat_posts_are_stored_without_repartitioning_and_exported_in_order(
    spark, tmp_path
):
    rows = [post(seq, dataset_id) for seq in (2, 0, 1) for dataset_id in (1, 100, 200)]
    posts = create_df(spark, "posts", rows).coalesce(1)
    steps = resolve_steps(summary_steps(None, DEFAULT_RUN_TIME), ["flat_posts_csv"])
    flow = Flow(spark, str(tmp_path), steps)
    flow.run({"datasets": posts.select("dataset_id").distinct(), "posts": posts})
    assert len(flow.read("flat_posts_csv").inputFiles()) == 1
    expected = flatten_posts(posts.filter("dataset_id = 100"))
    assert collect_sorted_rows(flow.read("flat_posts_csv", 100)) == collect_sorted_rows(
        expected
    )
    header, csv_rows = read_csv_records(
        *tmp_path.glob("flat_posts_csv/files/*/dataset_id=100")
    )
    assert [row[header.index("id")] for row in csv_rows] == ["1000", "1001", "1002"]


def test_flow_resumes_from_failed_step(spark, awkward_dir, tmp_path):
    inputs = {
        name: read_table(spark, awkward_dir, name) for name in ("datasets", "posts")
    }
    fetcher = CountingFetcher(read_table(spark, awkward_dir, "media_responses"))
    statuses = []
    targets = ["fetch_media", "hashtag_counts", "match_media"]
    steps = resolve_steps(summary_steps(fetcher, DEFAULT_RUN_TIME), targets)
    (hashtag_step,) = (step for step in steps if step.name == "hashtag_counts")

    def crash_after_writing(batch):
        hashtag_step.run(batch)
        raise RuntimeError("made-up crash")

    patched_steps = [
        replace(step, run=crash_after_writing) if step is hashtag_step else step
        for step in steps
    ]
    failing_flow = Flow(spark, str(tmp_path), patched_steps)
    with pytest.raises(RuntimeError, match="made-up crash"):
        failing_flow.run(
            inputs, concurrency=1, report=lambda _, status: statuses.append(status)
        )
    assert failing_flow.log.last_status() == statuses[-1] == "FAILED: hashtag_counts"
    download_mtimes = get_file_mtimes(tmp_path / "fetch_media")

    flow = Flow(spark, str(tmp_path), steps)
    flow.run(inputs)
    assert flow.log.last_status() == "FINISHED: RunFlow"
    assert get_file_mtimes(tmp_path / "fetch_media") == download_mtimes
    assert set(fetcher.requested.values()) == {1}
    expected_df = hashtag_counts(inputs["posts"].filter("dataset_id != 4"))
    assert collect_sorted_rows(flow.read("hashtag_counts")) == collect_sorted_rows(
        expected_df
    )
    runs = collect_sorted_rows(flow.inventory(targets), "output", "made_in_run")
    assert set(runs) == {("fetch_media", 1), ("hashtag_counts", 2), ("match_media", 2)}

    manifest_dir, counts_dir, clusters_dir = (
        flow.store(name).folders("files").filter("dataset_id = 1").first().folder
        for name in targets
    )
    downloads = [
        row for row in query_rows("fetch_media", awkward_dir) if row["dataset_id"] == 1
    ]
    assert len(list_part_files(manifest_dir)[0].read_text().splitlines()) == len(
        downloads
    )
    expected_counts = collect_sorted_rows(expected_df.filter("dataset_id = 1"))
    assert read_csv_records(counts_dir) == (
        ["hashtag", "count"],
        [[t, str(n)] for _, t, n in expected_counts],
    )
    expected_clusters = sorted(
        sorted(c) for d, c in naive.dataset_clusters(awkward_dir) if d == 1
    )
    assert json.loads(list_part_files(clusters_dir)[0].read_text()) == expected_clusters


def test_incremental_run_processes_only_new_datasets(spark, awkward_dir, tmp_path):
    datasets, posts = (
        read_table(spark, awkward_dir, name) for name in ("datasets", "posts")
    )
    flow = Flow(spark, str(tmp_path), ENTITY_COUNT_STEPS[:1])
    flow.run({"datasets": datasets.filter("dataset_id = 1"), "posts": posts})
    flow.run({"datasets": datasets.filter("dataset_id <= 2"), "posts": posts})
    inventory = flow.inventory(["hashtag_counts"])
    assert collect_sorted_rows(inventory, "dataset_id", "made_in_run") == [
        (1, 1),
        (2, 2),
    ]
    assert collect_sorted_rows(flow.read("hashtag_counts")) == collect_sorted_rows(
        hashtag_counts(posts.filter("dataset_id <= 2"))
    )
