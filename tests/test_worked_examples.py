"""Job tests on small inputs with manually computed expected results."""

import pytest

from postlens.cli import discover_jobs
from tests.support.rows import (
    BASE_TIMESTAMP,
    dataset,
    post,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: collect_sorted_rows(
        discover_jobs()[job_name](spark, write_tables(tmp_path, **tables))
    )


def test_reply_threads(run):
    reply_edges = [(10, None), (11, 10), (12, 11), (12, 10), (13, 14), (14, 9)]
    posts = [
        post(n, id=post_id, in_reply_to_status_id=parent_id)
        for n, (post_id, parent_id) in enumerate(reply_edges)
    ]
    posts.append(post(0, dataset_id=2, id=15, in_reply_to_status_id=10))
    assert run("reply_threads", posts=posts) == [
        (1, 10, 10, 0, 3),
        (1, 11, 10, 1, 3),
        (1, 12, 10, 2, 3),
        (1, 13, 13, 0, 1),
        (1, 14, 14, 0, 1),
        (2, 15, 15, 0, 1),
    ]


def test_mention_pagerank(run):
    # Node a has no incoming edges, so it has only the base rank s. Then b has s + 0.85 * 2/3 * s
    # and c has s + 0.85 * 1/3 * s, and the three ranks sum to 3.85 * s = 1.
    actual = run(
        "mention_pagerank", posts=[post(0, author="A", mentions=["b", "B", "c", "a"])]
    )
    raw_ranks = {"a": 1, "b": 1 + 0.85 * 2 / 3, "c": 1 + 0.85 / 3}
    assert actual == [
        (1, name, pytest.approx(rank / 3.85)) for name, rank in raw_ranks.items()
    ]


def test_mention_degrees(run):
    posts = [post(0, author="A", mentions="bBca"), post(1, author="b", mentions="A")]
    assert run(
        "mention_degrees", posts=[*posts, post(2, author=None, mentions=["c"])]
    ) == [
        (1, "a", 3, 1, 2, 1, 1),
        (1, "b", 1, 2, 1, 1, 1),
        (1, "c", 0, 1, 0, 1, 0),
    ]


def test_retweet_network(run):
    retweets = [
        (1, "7", "Bob"),
        (1, "7", "Bob"),
        (2, "7", "bob"),
        (3, "8", "BOB"),
        (4, "9", "ann"),
    ]
    posts = [
        post(
            n,
            id=post_id,
            retweeted_status={"id_str": original_id, "user": {"screen_name": name}},
        )
        for n, (post_id, original_id, name) in enumerate([*retweets, (5, None, "bob")])
    ]
    assert run("retweet_network", posts=posts) == [
        (1, "ann", "ann", 1, 1),
        (1, "ann", "bob", 3, 2),
    ]


def test_hashtag_cooccurrence(run):
    post_tags = [(1, ["x", "X"]), (1, ["y"]), (2, ["Y", "x", "z"]), (3, ["x"])]
    posts = [
        post(n, id=post_id, tags=tags) for n, (post_id, tags) in enumerate(post_tags)
    ]
    assert run("hashtag_cooccurrence", posts=posts) == [
        (1, "x", "y", 2, 2 / 3),
        (1, "x", "z", 1, 1 / 3),
        (1, "y", "z", 1, 1 / 2),
    ]


def test_hashtag_drilldown(run):
    posts = [
        post(0, id=1, author="Ann", tags=["x", "X", "y"], mentions=["m", "M"]),
        post(1, id=1, author="ann", tags=["x", "z"], mentions=["n"]),
        post(2, id=2, author="bob", tags=["x"]),
        post(3, id=3, author=None, tags=["w"]),
    ]
    assert run("hashtag_drilldown", posts=posts) == [
        (1, "w", 1, 1, 0, None, None),
        (1, "x", 3, 2, 2, "z", "m"),
        (1, "y", 1, 1, 1, "x", "m"),
        (1, "z", 1, 1, 1, "x", "n"),
    ]


def test_dataset_overlap(run):
    ids_by_dataset = {1: [1, 1, 2, 3], 2: [2, 3, 4, 5], 3: [5], 4: [6]}
    posts = [
        post(n, dataset_id, post_id)
        for dataset_id, ids in ids_by_dataset.items()
        for n, post_id in enumerate(ids)
    ]
    assert run("dataset_overlap", posts=posts) == [
        (1, 2, 2, 3, 4, 0.4),
        (2, 3, 1, 4, 1, 0.25),
    ]


def test_comparison_similarity(run):
    posts = [
        post(0, 1, tags="xxxyyyY"),
        post(0, 2, tags="y" * 5 + "z" * 12),
        post(0, 3, tags="q"),
    ]
    comparison_pairs = [
        (1, other_id, BASE_TIMESTAMP) for other_id in (1, 2, 2, 3, 4, 99, None)
    ]
    datasets = [dataset(n) for n in (1, 2, 3, 4)]
    assert run(
        "comparison_similarity",
        posts=posts,
        datasets=datasets,
        comparisons=comparison_pairs,
    ) == [
        (1, 2, 1, 1, 1, pytest.approx(4 * 5 / (5 * 13))),
        (1, 3, 0, 2, 1, 0.0),
        (1, 4, 0, 2, 0, None),
    ]


def test_comparison_candidates(run):
    datasets = [
        dataset(1),
        dataset(2, date_path=""),
        dataset(3, user="bob", published=BASE_TIMESTAMP),
        dataset(4, user="Ann"),
        dataset(5, date_path="folder-1"),
    ]
    assert run("comparison_candidates", datasets=datasets) == [
        (1, 2, 1, 3),
        (3, 0, 0, None),
        (4, 1, 0, 3),
        (5, 2, 1, 3),
    ]


def test_rehydrate_post_ids(run):
    versions = [(3, "first"), (9, None), (5, "second")]
    archive = [
        post(0, id=1, text=text, retweet_count=n, archive_id=n) for n, text in versions
    ]
    posts = [post(0, id=1), post(1, id=1), post(2, id=2)]
    assert run("rehydrate_post_ids", posts=posts, archive_posts=archive) == [
        (1, "1", True, 9, "Ann", None, 9),
        (1, "2", False, None, None, None, None),
    ]


def test_flow_step_report(run):
    events = [
        ("a", "STARTED", 0),
        ("b", "STARTED", 9),
        ("a", "FINISHED", 7),
        ("b", "FINISHED", 5),
    ]
    events += [
        ("a", "FINISHED", 8),
        ("a", "STARTED", 9),
        ("a", "STARTED", 9),
        ("a", "FAILED", 9),
    ]
    updates = [
        (n, BASE_TIMESTAMP.replace(second=second), None, folder, f"{event}: Fetch")
        for n, (folder, event, second) in enumerate(events)
    ]
    progress_update = (99, BASE_TIMESTAMP, None, "a", "STARTED: Fetch - 5/9")
    actual = run("flow_step_report", job_updates=[*updates, *updates, progress_update])
    assert actual == [("Fetch", 4, 2, 1, 1, 7.0, 3.5, 7.0)]
