import hashlib
import io
from pathlib import Path

import requests

from postlens.jobs.media import audit_media_store, fetch_media
from postlens.operators import media
from postlens.sources.store import DatasetStore
from postlens.sources.web import http_fetcher
from tests.support.rows import (
    list_part_files,
    create_df,
    post,
    collect_sorted_rows,
    get_file_mtimes,
    write_tables,
)


def test_fetch_media_writes_files_manifest_and_failures_idempotently(spark, tmp_path):
    responses = {
        "a/p.png": (200, b"one"),
        "b/p.png": (304, b"two"),
        "c/p.png": (404, b"gone"),
    }
    responses |= {"empty": (204, None), "down": (None, None), "dir/": (200, b"index")}
    data_dir = write_tables(
        tmp_path / "in",
        posts=[post(0, photos=[*responses, "absent", "a/p.png"])],
        media_responses=2
        * [(url, status, None, body) for url, (status, body) in responses.items()],
    )
    fetch_media(spark, data_dir, str(tmp_path))

    store = DatasetStore(spark, str(tmp_path / "photos/fetch_media"))
    contents = collect_sorted_rows(store.read("media_files"), "file", "content")
    assert contents == [("empty", b""), ("p.png", b"two")]
    assert collect_sorted_rows(store.read("failed_downloads"), "url", "reason") == [
        ("absent", "unreachable"),
        ("c/p.png", "refused"),
        ("dir/", "skipped"),
        ("down", "unreachable"),
    ]
    (manifest,) = list_part_files(store.folders("files").first().folder)
    assert manifest.read_text().splitlines() == [
        f"{hashlib.md5(body).hexdigest()} media/{file}"
        for body, file in [(b"one", "p.png"), (b"two", "p.png"), (b"", "empty")]
    ]

    mtimes_before = get_file_mtimes(tmp_path)
    assert fetch_media(spark, data_dir, str(tmp_path)).count() == 3
    audit = audit_media_store(spark, str(tmp_path / "photos/fetch_media"))
    assert collect_sorted_rows(audit, "file", "verdict") == [
        ("empty", "ok"),
        ("p.png", "overwritten"),
    ]
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_audit_files_assigns_each_verdict(spark):
    md5_a, md5_b = (hashlib.md5(body).hexdigest() for body in (b"1", b"22"))
    file_rows = [
        (1, name, b"1") for name in ("fine media/x", "changed", "shared", "Stray")
    ]
    checksums = {
        "fine media/x": [md5_a, md5_a],
        "changed": [md5_b],
        "shared": [md5_a, md5_b],
        "stray": [md5_a],
    }
    manifest_rows = [
        (1, f"{md5} media/{name}") for name, md5s in checksums.items() for md5 in md5s
    ]
    files = create_df(spark, "dataset_id LONG, file STRING, content BINARY", file_rows)
    manifests = create_df(spark, "dataset_id LONG, line STRING", manifest_rows)
    assert collect_sorted_rows(media.audit_files(files, manifests)) == [
        (1, "Stray", 0, md5_a, 1, "unlisted"),
        (1, "changed", 1, md5_a, 1, "corrupt"),
        (1, "fine media/x", 2, md5_a, 1, "ok"),
        (1, "shared", 2, md5_a, 1, "overwritten"),
        (1, "stray", 1, None, None, "missing"),
    ]


def test_http_download_deduplicates_urls_and_records_errors(spark, tmp_path):
    request_log_path = str(tmp_path / "requests.txt")

    class FakeHTTPAdapter(requests.adapters.BaseAdapter):
        """Return stub responses inside the Spark task without opening a connection."""

        def send(self, request, **kwargs):
            with open(request_log_path, "a") as log:
                print(request.url, file=log)
            if request.url.endswith("slow"):
                raise requests.Timeout
            response = requests.Response()
            response.status_code, response.raw = int(request.url[-3:]), io.BytesIO(
                b"body"
            )
            return response

        def close(self):
            pass

    def create_session():
        session = requests.Session()
        session.mount("http://", FakeHTTPAdapter())
        return session

    urls = ["http://h.example/200", "http://h.example/404", "http://h.example/slow"]
    posts = create_df(
        spark, "posts", [post(0, n, photos=[*urls, "no scheme"]) for n in (1, 2)]
    )
    requests_df = media.photo_requests(posts)
    log = media.download_log(
        requests_df,
        media.download(requests_df, http_fetcher(new_session=create_session)),
    )

    assert collect_sorted_rows(
        media.successful_downloads(log), "dataset_id", "size"
    ) == [(1, 4), (2, 4)]
    assert collect_sorted_rows(
        media.failed_downloads(log).filter("dataset_id = 1"), "status", "reason"
    ) == [
        (None, "unreachable"),
        (None, "unreachable"),
        (404, "refused"),
    ]
    assert sorted(Path(request_log_path).read_text().split()) == urls
