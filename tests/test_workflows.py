"""End-to-end workflow tests: load files, finalize datasets, view pages, compare and purge."""

import json
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from postlens.jobs import comparisons, flows, pages
from postlens.plans.pages import PageNotFound
from postlens.scale.scratch import scratch_path, scratch_scope
from tests.support.pictures import convert_image, generate_image, png
from tests.support.rows import (
    BASE_TIMESTAMP,
    dataset,
    list_part_files,
    post,
    collect_sorted_rows,
    write_tables,
)


def line(id: int, **fields) -> str:
    return json.dumps(post(0, id=id, **fields))


@pytest.fixture(scope="module")
def photos(spark):
    """Return responses for a synthetic image in three formats, with wrong or missing extensions."""
    original = png(np.dstack(3 * [generate_image(1, 96, 128)]))
    formats = {"a.png": "jpeg", "b.jpg": "gif", "c": "png"}
    return [
        (name, 200, None, convert_image(spark, original, fmt))
        for name, fmt in formats.items()
    ]


def test_reloading_file_overwrites_only_its_own_results(spark, tmp_path):
    def load_files(folder, files):
        (tmp_path / folder).mkdir()
        for name, lines in files.items():
            (tmp_path / folder / name).write_text("\n".join(lines))
        return collect_sorted_rows(
            flows.files_to_summary(spark, str(tmp_path / folder), str(tmp_path / "out"))
        )

    tagged_line = line(
        1, tags="aB", mentions="m", retweet_count=4, profile={"followers_count": 7}
    )
    initial_files = {
        "my posts+1.txt": [tagged_line + "\r", "", line(2, author="bob")],
        "b.jsonl": ["junk"],
    }
    unchanged = ("my posts+1.txt", 2, 1, 1, "2", 2, 7, "b", "m", "1")
    assert load_files("monday", initial_files) == [
        ("b.jsonl", 0, 1, 0, None, 0, 0, None, None, None),
        unchanged,
    ]
    assert load_files("tuesday", {"b.jsonl": [line(3)], "a": [line(4, tags="z")]}) == [
        ("a", 1, 0, None, "4", 1, 0, "z", None, None),
        ("b.jsonl", 1, 0, None, "3", 1, 0, None, None, None),
        unchanged,
    ]


@pytest.fixture(scope="module")
def served(spark, photos, tmp_path_factory):
    """Return all page rows and a function that loads one page without the source posts table."""
    output_dir = tmp_path_factory.mktemp("pages")
    datasets = [dataset(1), dataset(2, published=BASE_TIMESTAMP)]
    profile = {"followers_count": 6, "friends_count": 4}
    posts = [
        post(
            0,
            tags="xxy",
            mentions="m",
            urls=["//h/1"],
            photos=["c", "c"],
            retweet_count=3,
        ),
        post(1, photos=["a.png"], profile=profile),
        *(post(seq, 2) for seq in range(1_600)),
    ]
    data_dir = write_tables(
        output_dir / "in", datasets=datasets, posts=posts, media_responses=photos
    )
    all_page_rows = collect_sorted_rows(
        pages.serve_summary_pages(spark, data_dir, str(output_dir))
    )
    catalog_only_dir = write_tables(output_dir / "later", datasets=datasets)
    return all_page_rows, partial(
        pages.summary_page, spark, catalog_only_dir, str(output_dir)
    )


def test_large_sample_preview_does_not_materialize_full_posts(
    spark, served, split_plans
):
    with scratch_scope(spark):
        preview = collect_sorted_rows(
            served[1](dataset_id=2).filter("panel = 'sample'"), "rank", "sample_seq"
        )
        scratch_dir = Path(scratch_path(spark, "any").removeprefix("file:")).parent
        written_columns = {
            name
            for file in scratch_dir.glob("*/part-*")
            for name in pq.read_schema(file).names
        }
    assert preview == list(
        zip(range(1, 1_003), sorted(seq for _, seq in preview), strict=True)
    )
    assert "seq" in written_columns and "text" not in written_columns


def test_owner_sees_full_page_from_materialized_results(served):
    page = served[1](date_path="folder-1", viewer="ann")
    assert collect_sorted_rows(
        page, "panel", "rank", "label", "value", "sample_id"
    ) == [
        ("domains", 1, "h", 1, None),
        ("follow_ratio", 1, "Ann", 1.5, None),
        ("followers", 1, "Ann", 6, None),
        ("hashtags", 1, "x", 2, None),
        ("hashtags", 2, "y", 1, None),
        ("matches", 1, "c", 3, None),
        ("mentions", 1, "m", 1, None),
        ("photos", 1, "c", 2, None),
        ("photos", 2, "a.png", 1, None),
        ("retweets", 1, "1000", 3, None),
        ("sample", 1, None, None, "1000"),
        ("sample", 2, None, None, "1001"),
        ("summary", 1, "term1", 2, None),
        ("urls", 1, "//h/1", 1, None),
    ]
    assert (
        served[1](dataset_id=1, viewer="ann", k=1).filter("panel = 'hashtags'").count()
        == 1
    )


@pytest.mark.parametrize("viewer", ["bob", "Ann", "", None])
def test_non_owners_see_only_published_pages(served, viewer):
    with pytest.raises(PermissionError):
        served[1](dataset_id=1, viewer=viewer)
    with pytest.raises(PageNotFound):
        served[1](dataset_id=3, viewer=viewer)
    assert (
        served[1](dataset_id=2, viewer=viewer).filter("panel = 'sample'").count()
        == 1_002
    )


def test_bulk_pages_apply_same_access_rules_as_single_page(served):
    def get_page_rows(dataset_id, viewer):
        return [row[2:] for row in served[0] if row[:2] == (dataset_id, viewer)]

    assert (
        get_page_rows(1, "stranger")
        == get_page_rows(1, "anonymous")
        == [("denied", 1, None, None, None, None)]
    )
    assert (
        get_page_rows(2, "stranger")
        == get_page_rows(2, "anonymous")
        == get_page_rows(2, "owner")
    )
    assert get_page_rows(1, "owner") == [
        row[1:] for row in collect_sorted_rows(served[1](dataset_id=1, viewer="ann"))
    ]


def test_comparisons_are_exported_and_built_from_materialized_counts(spark, tmp_path):
    datasets = [dataset(n) for n in (1, 2, 3)]
    posts = [post(0, tags=["}", ""]), post(0, 2, tags="}}")]
    comparison_pairs = [
        (2, 1, BASE_TIMESTAMP),
        (2, 3, BASE_TIMESTAMP),
        (9, 1, BASE_TIMESTAMP),
    ]
    data_dir = write_tables(
        tmp_path / "in", datasets=datasets, posts=posts, comparisons=comparison_pairs
    )
    comparisons.comparison_table(spark, data_dir, str(tmp_path))
    (part_file,) = list_part_files(tmp_path / "comparison_table/tables/dataset_id=2")
    assert list(map(json.loads, part_file.read_text().splitlines())) == [
        {"hashtag": "}", "count_1": 1, "count_2": 2, "count_3": 0},
        {"hashtag": "", "count_1": 1, "count_2": 0, "count_3": 0},
    ]

    catalog_only_dir = write_tables(tmp_path / "later", datasets=datasets)
    wide_table = comparisons.wide_comparison(
        spark, catalog_only_dir, str(tmp_path), 1, [2, 2, 77]
    )
    assert wide_table.columns == ["hashtag", "count_1", "count_2"]
    assert collect_sorted_rows(wide_table) == [("", 1, 0), ("}", 1, 2)]
