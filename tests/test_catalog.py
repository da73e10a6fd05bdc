"""Tests for dataset visibility and search request processing in the catalog."""

import pytest

from postlens.jobs import DEFAULT_RUN_TIME
from postlens.jobs.catalog import visible_datasets
from postlens.plans.searches import Searches
from postlens.sources.tables import read_table
from tests.support.rows import (
    BASE_TIMESTAMP,
    dataset,
    create_df,
    sort_rows,
    post,
    read_rows,
    collect_sorted_rows,
    get_file_mtimes,
    write_tables,
)


def read_sorted_distinct_rows(data_dir, table):
    return sort_rows({tuple(row.values()) for row in read_rows(data_dir, table)})


@pytest.mark.parametrize("viewer", [None, "", "Ann"])
def test_private_datasets_are_hidden_from_non_owners(spark, tmp_path, viewer):
    rows = [dataset(1), dataset(2, published=BASE_TIMESTAMP), dataset(3, user="")]
    visible_df = visible_datasets(spark, write_tables(tmp_path, datasets=rows), viewer)
    assert collect_sorted_rows(visible_df, "view", "dataset_id") == [
        ("anonymous", 2),
        ("signed_in", 2),
    ]


def test_search_processing_is_incremental_and_idempotent(spark, tmp_path):
    texts = ["red fox", "a RED hen", "redder", "red"]
    archive = [
        post(n, text=text, tags=["x"]) | {"archive_id": 10 * n}
        for n, text in enumerate(texts)
    ]
    requests = [
        (1, BASE_TIMESTAMP, "ann", "Red", "2"),
        (2, BASE_TIMESTAMP, "", "red", "2"),
        (3, BASE_TIMESTAMP, "bob", None, ""),
    ]

    def process_requests(rows):
        datasets = create_df(spark, "datasets", [dataset(7)])
        searches = Searches(
            datasets,
            create_df(spark, "archive_posts", archive),
            str(tmp_path),
            DEFAULT_RUN_TIME,
        )
        searches.serve(create_df(spark, "search_requests", rows))
        return searches

    refusals = collect_sorted_rows(
        process_requests(requests).catalog.calls("search_requests"),
        "request_id",
        "refusal",
    )
    assert refusals == [(1, None), (2, "not signed in"), (3, "no term")]
    mtimes_before = get_file_mtimes(tmp_path)
    process_requests(requests)
    assert get_file_mtimes(tmp_path) == mtimes_before

    searches = process_requests(
        [*requests, (4, BASE_TIMESTAMP, "bob", "#x hen from:ANN", "lots")]
    )
    matched_posts = collect_sorted_rows(
        searches.results.read("posts"), "dataset_id", "seq", "text"
    )
    assert matched_posts == [
        (8, 0, "red fox"),
        (8, 1, "a RED hen"),
        (9, 0, "a RED hen"),
    ]
    assert collect_sorted_rows(searches.catalog.read(), "date_path", "status") == [
        (date_path, "FINISHED: RunFlow")
        for date_path in ("202403051200-id8", "202403051200-id9", "folder-7")
    ]
