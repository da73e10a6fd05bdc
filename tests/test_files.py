"""Tests for writer output, verified with standard library readers, and for exact round trips."""

import json

import pytest
from pyspark.sql.functions import col, lit

from postlens.filesystem import LISTING_PARALLELISM_KEY
from postlens.jobs import counts, exports, rankings
from postlens.operators.flatten import FLAT_COLUMNS
from postlens.operators.parsing import BadLineError
from postlens.schemas import POST_FIELDS
from postlens.sources import files, saved
from postlens.sources.posts import read_posts, write_posts
from postlens.sources.tables import read_table
from tests.support.rows import (
    read_csv_records,
    list_part_files,
    create_df,
    sort_rows,
    post,
    read_rows,
    collect_sorted_rows,
)


@pytest.fixture
def largest(awkward_dir):
    """Return the posts of the largest dataset, ordered by `seq`."""
    posts = (row for row in read_rows(awkward_dir, "posts") if row["dataset_id"] == 1)
    return sorted(posts, key=lambda row: row["seq"])


def write_file(root_dir, name, text):
    (root_dir / "dataset_id=1").mkdir(parents=True, exist_ok=True)
    (root_dir / "dataset_id=1" / name).write_bytes(text.encode())
    return str(root_dir)


def test_flat_csv_preserves_row_order_and_special_characters(
    spark, awkward_dir, largest, tmp_path, plan
):
    exports.flat_posts_csv(spark, awkward_dir, str(tmp_path))
    header, records = read_csv_records(tmp_path / "flat_posts_csv/dataset_id=1")
    assert header == FLAT_COLUMNS
    actual = [
        (record[header.index("id")], record[header.index("text")]) for record in records
    ]
    assert actual == [(row["id_str"], row["text"] or "") for row in largest]


def test_flat_csv_supports_legacy_header(spark, awkward_dir, tmp_path):
    exports.flat_posts_csv(spark, awkward_dir, str(tmp_path), legacy_header=True)
    header, _ = read_csv_records(tmp_path / "flat_posts_csv/dataset_id=1")
    assert (header[14], header[20], header[29]) == (
        "reweet_id",
        "user_screen_name",
        "user_screen_name",
    )


def test_large_dataset_preserves_order_across_part_files(
    spark, awkward_dir, largest, tmp_path, split_plans
):
    exports.post_id_list(spark, awkward_dir, str(tmp_path))
    part_files = list_part_files(tmp_path / "post_id_list/dataset_id=1")
    assert len(part_files) > 1
    assert "".join(p.read_text() for p in part_files).split() == [
        row["id_str"] for row in largest
    ]


def test_write_lines_sorts_rows_with_constant_dataset_id(spark, tmp_path):
    lines = spark.range(200).select(
        lit(1).alias("dataset_id"), (-col("id")).alias("seq"), col("id").cast("string")
    )
    files.write_lines(lines, str(tmp_path / "ids"), "id", order_by="seq")
    text = "".join(
        part.read_text() for part in list_part_files(tmp_path / "ids/dataset_id=1")
    )
    assert text.split() == [str(n) for n in reversed(range(200))]


@pytest.mark.parametrize(
    ("job", "header"),
    [
        (counts.domain_counts, "url,count"),
        (counts.photo_counts, "url,file,count"),
        (counts.follow_ratios, "user,count"),
        (counts.hashtag_edges, "user,hashtag"),
        (counts.mention_edges, "from_user,to_user"),
        (rankings.top_retweets, "tweet_id,count"),
    ],
)
def test_job_writes_expected_csv_header_and_row_count(
    spark, awkward_dir, tmp_path, job, header
):
    result = job(spark, awkward_dir, str(tmp_path))
    columns, records = read_csv_records(tmp_path / job.__name__ / "dataset_id=2")
    assert (",".join(columns), len(records)) == (
        header,
        result.filter("dataset_id = 2").count(),
    )


def test_write_fails_if_output_exists(spark, awkward_dir, tmp_path):
    write_file(tmp_path / "hashtag_counts", "kept.csv", "hashtag,count\n")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        counts.hashtag_counts(spark, awkward_dir, str(tmp_path))


def test_counts_round_trip_through_csv(spark, awkward_dir, tmp_path):
    written_rows = counts.hashtag_counts(spark, awkward_dir, str(tmp_path)).collect()
    loaded_df = saved.read_counts(spark, str(tmp_path / "hashtag_counts"), "hashtag")
    assert collect_sorted_rows(loaded_df) == sort_rows(
        (dataset_id, tag or None, count) for dataset_id, tag, count in written_rows
    )


def test_read_counts_handles_crlf_line_endings(spark, tmp_path):
    path = write_file(tmp_path, "counts.csv", 'hashtag,count\r\nnan,2\r\n"a,""b",1\r\n')
    assert collect_sorted_rows(saved.read_counts(spark, path, "hashtag")) == [
        (1, 'a,"b', 1),
        (1, "nan", 2),
    ]


@pytest.mark.parametrize(
    "text", ["url,count\na,1\n", "hashtag,count\na,1.5\n", "hashtag,count\na,\n"]
)
def test_read_counts_fails_on_invalid_header_or_count(spark, tmp_path, text):
    with pytest.raises(Exception, match="FAILED_READ_FILE|count is missing"):
        saved.read_counts(
            spark, write_file(tmp_path, "counts.csv", text), "hashtag"
        ).collect()


def test_posts_round_trip_through_jsonl_across_input_splits(
    spark, awkward_dir, largest, tmp_path
):
    write_posts(read_table(spark, awkward_dir, "posts"), str(tmp_path / "posts"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    try:
        loaded_df = (
            read_posts(spark, str(tmp_path / "posts"))
            .filter("dataset_id = 1")
            .orderBy("seq")
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert loaded_df.toArrow().to_pylist() == [
        row | {"seq": n} for n, row in enumerate(largest)
    ]
    first_line = (
        list_part_files(tmp_path / "posts/dataset_id=1")[0].read_bytes().split(b"\n")[0]
    )
    assert list(json.loads(first_line)) == list(POST_FIELDS)


def test_non_finite_coordinates_are_written_as_null(spark, tmp_path):
    row = post(0, coordinates={"coordinates": [float("nan"), -float("inf"), 1.5]})
    write_posts(create_df(spark, "posts", [row]), str(tmp_path / "posts"))
    loaded_df = read_posts(spark, str(tmp_path / "posts"))
    assert loaded_df.first().coordinates.coordinates == [None, None, 1.5]


def test_read_posts_fails_on_malformed_line(spark, tmp_path):
    write_file(tmp_path, "a.json", '{"id": 1, "id_str": "1"}\n')
    with pytest.raises(BadLineError, match="dataset 1, line 1: malformed"):
        read_posts(spark, write_file(tmp_path, "b.json", '{"id": 2, "id_s\n'))


def test_overview_joins_summaries_to_multiline_cluster_json(
    spark, awkward_dir, tmp_path
):
    summaries = exports.dataset_summaries(spark, awkward_dir, str(tmp_path))
    clusters_dir = write_file(
        tmp_path / "lists",
        "graph.json",
        json.dumps([["c", "a", "b"], ["x", "y"]], indent=2),
    )
    overview = saved.read_overview(
        spark, str(tmp_path / "dataset_summaries"), clusters_dir
    )
    expected = collect_sorted_rows(summaries, "id", "path", "term", "num_tweets")
    assert collect_sorted_rows(overview) == [
        row + ((2, 5, 3) if row[0] == 1 else (0, 0, 0)) for row in expected
    ]


@pytest.mark.parametrize(
    ("write", "columns"),
    [
        (files.write_csv, ["text", "seq", "ratio", "time", "last"]),
        (files.write_csv, ["text", "last"]),
        (files.write_csv, ["text"]),
        (files.write_json_lines, ["text", "seq", "ratio", "time"]),
        (files.write_lines, "text"),
    ],
)
def test_small_dataset_is_written_as_single_file_identical_to_spark_output(
    spark, tmp_path, monkeypatch, write, columns
):
    texts = [None, "", " a ", "#b", 'c,"d"', "e\nf\r", "\\", "😀\t", "null", "g" * 5000]
    rows = [(d, seq, text) for d in (-1, 5, None) for seq, text in enumerate(texts)]
    df = create_df(
        spark, "dataset_id BIGINT, seq BIGINT, text STRING", rows
    ).selectExpr(
        "*", "seq / 7e5 AS ratio", "timestamp_seconds(seq) AS time", "text AS last"
    )

    def write_and_read_files(name, pattern):
        write(df, str(tmp_path / name), columns, "seq")
        paths = (tmp_path / name).glob(pattern)
        return sorted(
            (file.parent.name, file.suffix, file.read_bytes()) for file in paths
        )

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        direct_output = write_and_read_files("a b%20#c", "*/*")
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(direct_output) == 3
    monkeypatch.setattr(files, "_is_new_and_mounted", lambda spark, path: False)
    assert direct_output == write_and_read_files("by spark", "*/part-*")


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    failing_expr = "IF(id = 99, raise_error('made-up crash'), 'x') AS line"
    df = spark.range(100).selectExpr("id AS dataset_id", "id", failing_expr)
    with pytest.raises(Exception, match="made-up crash"):
        files.write_lines(df, str(tmp_path / "lines"), "line", "id")
    assert not (tmp_path / "lines").exists()


def test_file_listing_tasks_are_capped_at_default_parallelism(spark, tmp_path):
    df = spark.range(300).selectExpr("id AS dataset_id", "string(id) AS line")
    files.write_lines(df, str(tmp_path / "lines"), "line", "line")
    tracker = spark.sparkContext.statusTracker()
    original_parallelism = spark.conf.get(LISTING_PARALLELISM_KEY)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "listing")
    spark.conf.unset(LISTING_PARALLELISM_KEY)
    try:
        loaded_df = files.read_whole_files(spark, str(tmp_path / "lines"))
    finally:
        spark.conf.set(LISTING_PARALLELISM_KEY, original_parallelism)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert loaded_df.count() == 300
    (job,) = map(tracker.getJobInfo, tracker.getJobIdsForGroup("listing"))
    assert (
        tracker.getStageInfo(job.stageIds[0]).numTasks
        <= spark.sparkContext.defaultParallelism
    )
