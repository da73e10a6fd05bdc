import json

import pytest

from postlens.jobs.loading import convert_lines_to_csv
from postlens.operators.flatten import flatten_posts
from postlens.operators.parsing import BadLineError, accepted_posts, check_lines
from postlens.plans.ingest import load_lines
from postlens.sources.tables import read_table
from tests.support.rows import (
    read_csv_records,
    list_part_files,
    create_df,
    read_rows,
    collect_sorted_rows,
    write_tables,
)

EMPTY_ENTITIES = {"hashtags": [], "user_mentions": [], "urls": []}


def line(**overrides) -> str:
    return json.dumps(
        {
            "id": 1,
            "id_str": "1",
            "user": {"screen_name": "a"},
            "entities": EMPTY_ENTITIES,
        }
        | overrides
    )


# Synthetic input lines, most of them deliberately invalid.
LINES_BY_STATUS = {
    "ok": [
        line(),
        f" \t{line()}\r",
        line(failure="x", items=[1], undeclared={"id": []}),
    ],
    "blank": ["", " \t\f"],
    "malformed": [
        line()[:-1],
        line() + line(),
        f"{line()},{line()}",
        line() + "]}",
        line() + " x",
        f"[{line()}]",
        "null",
        "42",
        "\N{NO-BREAK SPACE}",
        line().replace('"', "'"),
        line(text="x").replace('"x"', r'"\u12"'),
        line(extra=float("nan")),
    ],
    "not_a_post": [
        "{}",
        line(id=None),
        line(id_str=None, user=3),
        '{"delete": {"id": 1}}',
    ],
    "wrong_type": [
        line(id="1"),
        line(id=2**63),
        line(retweet_count=1.5),
        line(possibly_sensitive=0),
        line(place=""),
        line(user=[]),
        line(coordinates={"coordinates": ["NaN", 1]}),
        line(entities={"hashtags": ["plain"]}),
        line(user={"entities": {"url": {"urls": {}}}}),
    ],
    "no_author": [line(user=None), line(user={}, entities=None)],
    "no_entities": [
        line(entities=None),
        line(entities=EMPTY_ENTITIES | {"urls": None}),
    ],
    "null_url": [
        line(entities=EMPTY_ENTITIES | {"urls": urls}) for urls in ([{}], [None])
    ],
}


def test_each_line_gets_first_matching_validation_status(spark):
    cases = [
        (text, status) for status, texts in LINES_BY_STATUS.items() for text in texts
    ]
    lines_df = create_df(
        spark, "post_lines", [(1, n, text) for n, (text, _) in enumerate(cases)]
    )
    statuses = collect_sorted_rows(check_lines(lines_df), "line_no", "verdict")
    assert [(cases[n][0], status) for n, status in statuses] == cases


def test_preserves_id_precision_and_serializes_non_string_text_as_json(spark):
    lines_df = create_df(
        spark, "post_lines", [(1, 0, line(id=2**63 - 1, id_str=7, text=[True, "é"]))]
    )
    posts_df = accepted_posts(check_lines(lines_df))
    assert collect_sorted_rows(posts_df, "id", "id_str", "text") == [
        (2**63 - 1, "7", '[true,"é"]')
    ]


def test_reloading_dataset_overwrites_only_its_rows(spark, tmp_path, plan):
    initial_rows = [
        (1, 0, line()),
        (1, 1, " broken "),
        (2, 0, line(id=2)),
        (2, 1, "{}"),
        (3, 0, line()),
    ]
    store = load_lines(create_df(spark, "post_lines", initial_rows), str(tmp_path))
    assert collect_sorted_rows(store.read("quarantine", dataset_id=1)) == [
        (1, 1, "malformed", " broken ")
    ]

    replacement_rows = [(1, 5, line(id=9)), (3, 0, "")]
    store = load_lines(create_df(spark, "post_lines", replacement_rows), str(tmp_path))
    assert collect_sorted_rows(store.read("posts"), "dataset_id", "seq", "id") == [
        (1, 5, 9),
        (2, 0, 2),
    ]
    assert collect_sorted_rows(store.read("quarantine")) == [
        (2, 1, "not_a_post", "{}"),
        (3, 0, "blank", ""),
    ]


def test_strict_load_fails_on_invalid_line_and_writes_nothing(spark, tmp_path):
    lines_df = create_df(spark, "post_lines", [(1, 0, line()), (4, 2, line(id="x"))])
    with pytest.raises(BadLineError, match="dataset 4, line 2: wrong_type"):
        load_lines(lines_df, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())


def test_csv_conversion_matches_flattened_posts(spark, awkward_dir, tmp_path):
    posts = read_rows(awkward_dir, "posts")
    lines = [(row["dataset_id"], row["seq"], json.dumps(row)) for row in posts]
    data_dir = write_tables(tmp_path / "in", post_lines=[*lines, (9, 4, "not json")])

    flat_df = convert_lines_to_csv(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(flat_df) == collect_sorted_rows(
        flatten_posts(read_table(spark, awkward_dir, "posts"))
    )
    assert (
        len(read_csv_records(tmp_path / "convert_lines_to_csv/csv/dataset_id=6")[1])
        == 90
    )
    (rejected_file,) = list_part_files(
        tmp_path / "convert_lines_to_csv/rejected/dataset_id=9"
    )
    assert json.loads(rejected_file.read_text()) == {
        "line_no": 4,
        "verdict": "malformed",
        "line": "not json",
    }
