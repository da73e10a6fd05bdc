"""Small, skewed synthetic input tables covering edge-case values."""

import json
from datetime import timedelta
from random import Random

import numpy as np

from tests.support.pictures import fade, generate_image, png
from tests.support.rows import BASE_TIMESTAMP, dataset, post

BIG_ID = 2**62
NAMES = [
    "Ann",
    "ANN",
    "bob",
    "Éva",
    "𝒳",
    "ｚ",
    "",
    None,
    *(f"user{n}" for n in range(25)),
]
TAGS = [
    "Hot",
    "HOT",
    "hot",
    "null",
    "nan",
    "1e5",
    "",
    None,
    " a ",
    'q"u,o\\',
    "line\r\nbreak",
]
TAGS += [
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "😀",
    "ｚ",
    "Ёж",
    *(f"t{n}" for n in range(30)),
]
LINKS = [
    "http://U:p@Ex.COM:8080/a?x#f",
    "//bare.example",
    "no.scheme/a",
    "mailto:a@b",
    "",
    None,
]
LINKS += [
    "https://käbü.example/a b",
    "http://a_b.example#top",
    " http://padded.example/",
]
LINKS += [f"http://site{n}.example/{n % 3}" for n in range(30)]
TEXTS = [
    "red fox",
    "RED\tFox\njumps",
    ' "quoted", \\ ',
    "#hot is a word here",
    "redfox",
    "",
    None,
]
TIMES = ["Fri Mar 01 00:12:49 +0000 2024", "Mon Mar 01 00:59:59 +0000 2024", "", None]
TIMES += [
    "Sun Mar 10 02:30:00 -0330 2024",
    "Sat Mar 02 00:10:00 +0545 2024",
    "2024-03-01 00:12:49",
]
TIMES += [
    "Fri Feb 30 00:00:00 +0000 2024",
    "fri mar 01 00:12:49 +0000 2024",
    "Fri Mar 01 00:12:49",
]
POINTS = [
    [-77.0365, 38.9],
    [0.0078125, -0.0234375],
    [12.3456785, 1.0000005],
    [-1e-9, 0.0],
]
POINTS += [[1.0], [1.0, None], [1.0, 2.0, 3.0], [], None]
TERMS = [
    "red",
    " fox  RED ",
    "#hot",
    "#HOT @bob",
    "from:ann red",
    "#",
    "@",
    "re%",
    "  ",
    "",
    None,
]
COUNTS = [
    "3",
    " +2 ",
    "0",
    "-5",
    "007",
    "2,500",
    "1e3",
    "3\n",
    "9" * 18,
    "9" * 19,
    "",
    None,
]
FOLDERS = ["folder-1", "folder-2", "shared", "next", "other", "", None]
ACTIONS = 9 * ["publish"] + 4 * ["unpublish"] + ["delete", "?"]
EDGE_CASE_FOLDERS = {3: "shared", 7: "shared", 10: "shared", 5: "", 9: ""}
OWNERS = ["ann", "Ann", "bob", None]


def make_edge_case_tables(seed: int = 0) -> dict[str, list]:
    rng = Random(seed)
    choice = rng.choice
    responses = _make_responses()
    photo_urls = [*(row[0] for row in responses), "http://p.example/absent.png", None]
    posts = [_make_post(rng, n, photo_urls) for n in range(420)] + _make_reply_chain()
    rng.shuffle(posts)

    def random_timestamp():
        return BASE_TIMESTAMP + timedelta(seconds=rng.uniform(0, 9 * 86400))

    def make_event_log(num_events, make_fields):
        events = [
            (7 * n - 30, random_timestamp(), *make_fields()) for n in range(num_events)
        ]
        return rng.sample(events + events[::5], k=len(events + events[::5]))

    def random_dataset_id():
        return choice([1, 1, 1, *range(1, 13)])

    return {
        "posts": posts,
        "archive_posts": [
            {**row, "archive_id": 3 * n} for n, row in enumerate(posts[:250])
        ],
        "post_lines": [
            (n % 3, n, line) for n, line in enumerate(_make_raw_lines(posts[:80]))
        ],
        "media_responses": responses + responses[::4],
        "datasets": [
            dataset(
                n,
                text=choice(["#hot", "#hotter @bob", "from:Ann"]),
                date_path=EDGE_CASE_FOLDERS.get(n, f"folder-{n}"),
                user=choice(OWNERS[:3]),
                status={2: None, 6: "FAILED: Sampler"}.get(n, "FINISHED: RunFlow"),
                created=choice([random_timestamp(), random_timestamp(), None]),
                published=random_timestamp() if n % 3 == 1 or n == 9 else None,
                requested_count=choice([None, -4, 0, 20, 2**63 - 1]),
            )
            for n in (1, 2, 3, 5, 6, 7, 8, 9, 10)
        ],
        "search_requests": make_event_log(
            70, lambda: (choice([*OWNERS, "eve", ""]), choice(TERMS), choice(COUNTS))
        ),
        "job_updates": make_event_log(
            120,
            lambda: (
                choice([None, None, random_dataset_id()]),
                choice(FOLDERS),
                choice([None, "", "FINISHED: RunFlow", _report(rng.randrange(99))]),
            ),
        ),
        "catalog_actions": make_event_log(
            120, lambda: (choice(OWNERS), random_dataset_id(), choice(ACTIONS))
        ),
        "comparisons": [
            (random_dataset_id(), choice([random_dataset_id(), None]), BASE_TIMESTAMP)
            for _ in range(45)
        ],
    }


def _make_post(rng: Random, n: int, photo_urls: list) -> dict:
    choice = rng.choice

    def sample_or_none(values, max_size):
        return (
            None
            if rng.random() < 0.08
            else rng.choices(values, k=rng.randint(0, max_size))
        )

    def random_count():
        return choice([None, 0, -1, 7, rng.randrange(10_000), rng.randrange(10_000)])

    row = post(
        seq=choice([2 * n, 2 * n + 1, -2 * n - 1, (n + 1) * 2**45]),
        dataset_id=choice([1, 1, 1, 1, 2, 2, 3, 4, 5]) if n > 2 else 7,
        id=BIG_ID + rng.randrange(200),
        author=choice(NAMES),
        tags=sample_or_none(TAGS, 5),
        mentions=sample_or_none(NAMES, 2),
        urls=sample_or_none(LINKS, 3),
        photos=sample_or_none(photo_urls, 3),
        profile={
            **{
                f"{name}_count": random_count()
                for name in ("followers", "friends", "statuses")
            },
            "entities": {
                "url": {
                    "urls": [
                        {"expanded_url": u} for u in sample_or_none(LINKS[3:7], 2) or []
                    ]
                }
            },
            "verified": choice([True, False, None]),
        },
        text=choice(TEXTS),
        created_at=choice(TIMES),
        retweet_count=random_count(),
        in_reply_to_status_id=choice([None, BIG_ID, BIG_ID + rng.randrange(220)]),
        coordinates=choice([None, {"coordinates": choice(POINTS)}]),
        retweeted_status=choice(
            [
                None,
                None,
                {
                    "id_str": choice([None, "9", "10"]),
                    "user": {"screen_name": choice(NAMES)},
                },
            ]
        ),
    )
    if media := row["entities"]["media"]:
        media.append(
            choice([None, {"type": "video", "media_url": "http://p.example/clip.mp4"}])
        )
    return row | {name: None for name in ("user", "entities") if rng.random() < 0.04}


def _make_reply_chain() -> list[dict]:
    """Build a chain of 90 replies in dataset 6, each mentioning the previous author."""
    return [
        post(
            n,
            6,
            author=f"c{n:02}",
            mentions=[f"C{n - 1:02}"],
            in_reply_to_status_id=999 + n,
        )
        for n in range(1, 91)
    ]


def _report(index: int) -> str:
    """Build a job step status message, including progress when `index` is a multiple of five."""
    event = ["STARTED", "STARTED", "FINISHED", "FAILED"][index % 4]
    progress = f" - {index}/99" if index % 5 == 0 else ""
    return f"{event}: {['RunFlow', 'FetchMedia', 'Sampler'][index % 3]}{progress}"


def _make_responses() -> list[tuple]:
    bodies = {
        **{f"copy{n}.png": png(generate_image(1)) for n in range(9)},
        **{
            f"fade{n:02}.png?size=small": png(p, range(5))
            for n, p in enumerate(fade(2, 3, 12))
        },
        "a/twin.png": png(generate_image(1)),
        "b/twin.png;v=2": png(generate_image(4)),
        "twin.large.png#view": png(generate_image(5)),
        "_hidden.png": png(generate_image(4, 48, 40)),
        "käbü 😀.png": png(np.dstack(3 * [generate_image(5) + 15])),
        "..": png(generate_image(6)),
        "blank.png": png(np.zeros((5, 5))),
        "grey": png(np.full((9, 7), 200)),
        "nameless/": png(generate_image(1)),
        "cut.png": png(generate_image(1))[:-40],
        "page.png": b"<html>not found</html>",
        "empty.png": b"",
        "null.png": None,
    }
    failures = {"z/twin.png": 404, "busy.png": 503, "down.png": None}
    return [
        *(
            (f"http://p.example/{name}", 200, "text/html", body)
            for name, body in bodies.items()
        ),
        *(
            (f"http://p.example/{name}", status, None, png(generate_image(1)))
            for name, status in failures.items()
        ),
    ]


def _make_raw_lines(posts: list[dict]) -> list[str]:
    """Serialize posts as JSON lines and append deliberately malformed records."""
    json_lines = [
        json.dumps(row, ensure_ascii=n % 2 == 0, sort_keys=n % 3 == 0)
        for n, row in enumerate(posts)
    ]
    first = json_lines[0]
    overrides = [
        {"id": None},
        {"id": "7"},
        {"user": []},
        {"retweet_count": 1.5},
        {"text": 12},
    ]
    overrides += [
        {"entities": {"hashtags": ["plain"]}},
        {"possibly_sensitive": "no", "id_str": None},
    ]
    malformed = [
        "",
        " \t",
        "null",
        "42",
        f"[{first}]",
        first[:-9],
        first + first,
        f"{first},{first}",
    ]
    return [
        *json_lines,
        f"  {first}\t",
        *malformed,
        *(json.dumps(posts[0] | override) for override in overrides),
    ]
