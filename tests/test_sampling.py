from collections import defaultdict
from statistics import mean

import pytest

from postlens.jobs.exports import quick_sample, sample_posts
from postlens.operators.flatten import FLAT_COLUMNS
from postlens.sources.store import DatasetStore
from tests.support.rows import read_csv_records, read_rows, collect_sorted_rows


@pytest.fixture
def lines(awkward_dir):
    """Return each dataset's (seq, id_str) pairs, ordered by seq."""
    by_dataset = defaultdict(list)
    for row in sorted(read_rows(awkward_dir, "posts"), key=lambda row: row["seq"]):
        by_dataset[row["dataset_id"]].append((row["seq"], row["id_str"]))
    return by_dataset


@pytest.fixture
def equal_datasets(spark):
    return spark.range(10_000).selectExpr(
        "id DIV 5 AS dataset_id", "id % 5 AS seq", "'' AS id_str"
    )


def read_saved_ids(spark, output_dir, dataset_id):
    csv_dirs = dict(
        collect_sorted_rows(DatasetStore(spark, f"{output_dir}/samples").folders("csv"))
    )
    header, records = read_csv_records(csv_dirs[dataset_id])
    assert header == FLAT_COLUMNS
    return [record[header.index("id")] for record in records]


def test_sample_has_requested_size_and_overwrites_previous_sample(
    spark, awkward_dir, lines, tmp_path
):
    sample_posts(spark, awkward_dir, str(tmp_path), size=20, seed=1)
    sample = collect_sorted_rows(
        sample_posts(spark, awkward_dir, str(tmp_path), size=5, seed=2)
    )
    for dataset_id, all_lines in lines.items():
        sampled_rows = [row for row in sample if row[0] == dataset_id]
        assert [row[1] for row in sampled_rows] == list(
            range(1, min(5, len(all_lines)) + 1)
        )
        assert [row[2:4] for row in sampled_rows] == sorted(
            {row[2:4] for row in sampled_rows} & set(all_lines)
        )
    assert read_saved_ids(spark, tmp_path, 1) == [
        row[3] for row in sample if row[0] == 1
    ]


def test_quick_sample_returns_post_at_sampled_position_or_null(
    spark, awkward_dir, lines, tmp_path, plan
):
    draws = collect_sorted_rows(quick_sample(spark, awkward_dir, str(tmp_path)))
    requested_counts = {
        r["dataset_id"]: r["requested_count"]
        for r in read_rows(awkward_dir, "datasets")
    }
    assert [row[:2] for row in draws] == [
        (d, n) for d in sorted(requested_counts) for n in range(1, 11)
    ]
    hits = defaultdict(set)
    for dataset_id, _, position, *sampled_post in draws:
        max_position = (
            1000
            if requested_counts[dataset_id] is None
            else max(requested_counts[dataset_id], 0)
        )
        assert 0 <= position <= max_position
        assert tuple(sampled_post) == dict(enumerate(lines[dataset_id])).get(
            position, (None, None)
        )
        if sampled_post[0] is not None:
            hits[dataset_id].add(tuple(sampled_post))
    top_dataset_id = max(hits, key=lambda dataset_id: len(hits[dataset_id]))
    assert read_saved_ids(spark, tmp_path, top_dataset_id) == [
        id_str for _, id_str in sorted(hits[top_dataset_id])
    ]
