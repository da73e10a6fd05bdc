"""ARC-to-WARC conversion tests using synthetic archives, some deliberately corrupted."""

import base64
import gzip
import hashlib
import re

import pytest

from postlens.cli import get_module_jobs, main
from postlens.llm import jobs
from postlens.llm.warc import list_archive_files, convert_arcs, read_warcs
from tests.llm.support import with_clashing_columns
from tests.support.rows import create_df, collect_sorted_rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# A payload that could be mistaken for the start of a new ARC or WARC record.
PAYLOAD_WITH_RECORD_MARKERS = b"\r\n\r\nWARC/1.1\r\n\nhttp://x.example/ 0.0.0.0 19990101000000 text/html 3\n\xff\x00"


def arc(version: int, captures, encode_record=bytes) -> bytes:
    version_block = (
        b"%d 0 Made up\nURL IP-address Archive-date Content-type Archive-length\n"
        % version
    )
    v2_fields = " 200 - - 0 made-up.arc" if version == 2 else ""
    return b"".join(
        encode_record(
            f"{url} 192.0.2.1 {date} text/html{v2_fields} {len(block)}\n".encode()
            + block
            + b"\n"
        )
        for url, date, block in [
            ("filedesc://made-up.arc", "19960101000000", version_block),
            *captures,
        ]
    )


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.fixture
def convert(spark, tmp_path):
    def run_conversion(files: dict[str, bytes], **options):
        source = tmp_path / "old crawl"
        target = tmp_path / "new crawl"
        source.mkdir()
        for name, content in files.items():
            (source / name).write_bytes(content)
        files_df = list_archive_files(spark, str(source))
        paths_df = files_df.union(files_df).union(
            create_df(spark, "path STRING", [(None,)])
        )
        converted_df = convert_arcs(
            with_clashing_columns(paths_df), str(target), **options
        )
        return read_warcs(converted_df.selectExpr("warc AS path"))

    return run_conversion


def test_preserves_payloads_from_plain_v1_and_gzipped_v2_archives(convert):
    large_payload = bytes(range(256)) * 12_000
    v1_captures = [
        (
            "http://a.example/a b",
            "19961104142103",
            HTTP_HEADER + PAYLOAD_WITH_RECORD_MARKERS,
        )
    ]
    v2_captures = [
        ("ftp://b.example/", "200102030405", large_payload),
        ("http://c.example/", "20200229", HTTP_HEADER),
    ]
    records_df = convert(
        {"1%.arc": arc(1, v1_captures), "2.arc.gz": arc(2, v2_captures, gzip.compress)}
    )
    assert collect_sorted_rows(
        records_df, "url", "record_type", "date", "payload", "payload_digest"
    ) == [
        (
            "ftp://b.example/",
            "resource",
            "2001-02-03T04:05:00Z",
            large_payload,
            digest(large_payload),
        ),
        (
            "http://a.example/a%20b",
            "response",
            "1996-11-04T14:21:03Z",
            PAYLOAD_WITH_RECORD_MARKERS,
            digest(PAYLOAD_WITH_RECORD_MARKERS),
        ),
        ("http://c.example/", "response", "2020-02-29T00:00:00Z", b"", digest(b"")),
    ]


def test_duplicate_payloads_become_revisits_of_earliest_capture(convert, plan):
    def make_captures(*host_years):
        return [
            (f"http://{n}.example/", f"{year}0101000000", HTTP_HEADER + b"same")
            for n, year in host_years
        ]

    later_captures = make_captures(*((n, 2005) for n in range(3, 100)))
    mixed_version_arc = arc(1, make_captures((0, 2001), (1, 2001))) + arc(
        2, later_captures
    )
    records = convert(
        {"a.arc": arc(1, make_captures((2, 2003))), "b.arc": mixed_version_arc}
    ).collect()
    (original,) = [record for record in records if record.record_type == "response"]
    assert (original.url, original.payload) == ("http://0.example/", b"same")
    revisits = {
        (r.refers_to, r.payload, r.payload_digest) for r in records if r != original
    }
    assert revisits == {(original.record_id, b"", digest(b"same"))}
    assert len({record.record_id for record in records}) == 100


def test_cli_converts_only_archive_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/notes.txt").write_text("no archive")
    (tmp_path / "in/a.arc").write_bytes(
        arc(1, [("http://a.example/", "20010101000000", HTTP_HEADER)])
    )
    main(
        ["convert_crawl", f"{tmp_path}/in", "--output-dir", f"{tmp_path}/out"],
        get_module_jobs(jobs),
    )
    records_df = read_warcs(list_archive_files(spark, f"{tmp_path}/out"))
    assert collect_sorted_rows(records_df, "url") == [("http://a.example/",)]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(convert):
    captures = [
        ("http://a.example/", "20010101000000", HTTP_HEADER + p)
        for p in 2 * [b"", b"long"]
    ]
    records_df = convert({"a.arc": arc(1, captures)}, min_revisit_bytes=1)
    assert collect_sorted_rows(records_df, "record_type", "stored_bytes") == [
        *2 * [("response", 0)],
        ("response", 4),
        ("revisit", 0),
    ]


def test_output_conforms_to_warc_spec(convert, tmp_path):
    convert(
        {
            "a.arc": arc(
                1, [("http://a.example/", "19961104142103", HTTP_HEADER + b"hi")]
            )
        }
    )
    (warc_path,) = (tmp_path / "new crawl").glob("a-*.warc.gz")
    _, warcinfo, record = (
        gzip.decompress(warc_path.read_bytes()).decode().split("WARC/1.1\r\n")
    )
    assert warcinfo.startswith("WARC-Type: warcinfo\r\n")
    assert re.sub("<urn:uuid:[0-9a-f-]{36}>", "ID", record).split("\r\n") == [
        "WARC-Type: response",
        "WARC-Record-ID: ID",
        "WARC-Warcinfo-ID: ID",
        "WARC-Date: 1996-11-04T14:21:03Z",
        "WARC-Target-URI: http://a.example/",
        f"WARC-Payload-Digest: sha1:{digest(b'hi')}",
        "Content-Type: application/http; msgtype=response",
        "WARC-IP-Address: 192.0.2.1",
        f"WARC-Block-Digest: sha1:{digest(HTTP_HEADER + b'hi')}",
        f"Content-Length: {len(HTTP_HEADER) + 2}",
        *("", "HTTP/1.0 200 OK", "Content-Type: text/html", "", "hi", "", ""),
    ]


@pytest.mark.parametrize("files", [{}, {"only-a-version-block.arc": arc(1, [])}])
def test_input_without_captures_produces_no_records(convert, files):
    assert convert(files).isEmpty()


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (
            arc(1, [("http://a.example/", "20010101000000", HTTP_HEADER)])[:-9],
            "ends inside",
        ),
        (
            arc(3, [("http://a.example/", "20010101000000", HTTP_HEADER)]),
            "known version",
        ),
        (
            arc(1, [("http://a.example/", "20011301000000", HTTP_HEADER)]),
            "unreadable header",
        ),
    ],
    ids=["cut off", "unknown version", "impossible date"],
)
def test_malformed_file_raises_with_filename_and_leaves_no_output(
    convert, tmp_path, content, complaint
):
    with pytest.raises(Exception, match=f"bad.arc: .*{complaint}"):
        convert({"bad.arc": content})
    assert [path.name for path in tmp_path.iterdir()] == ["old crawl"]


def test_salvage_recovers_records_before_corruption_and_reports_errors(spark, tmp_path):
    def make_captures(host, year):
        return [
            (f"http://{host}.example/{p}", f"{year}0101", HTTP_HEADER + p.encode())
            for p in "ab"
        ]

    valid_gzip_prefix = arc(2, make_captures("zip", 2002)[:1], gzip.compress)
    oversized_record_header = (
        b"http://x.example/ 192.0.2.1 20010101 text/html %d\n" % 10**17
    )
    files = {
        "cut.arc": arc(1, make_captures("cut", 2001))[:-9],
        "endless.arc": arc(1, []) + oversized_record_header,
        "sound.arc": arc(1, make_captures("sound", 2003)),
        "zip.arc.gz": valid_gzip_prefix + gzip.compress(b"")[:10] + b"\xff" * 20,
    }
    source, target, report = (tmp_path / name for name in ("in", "out", "report"))
    source.mkdir()
    for name, content in files.items():
        (source / name).write_bytes(content)
    options = ["--salvage", f"--output-dir={target}", f"--result={report}"]
    main(["convert_crawl", str(source), *options], get_module_jobs(jobs))

    report_rows = collect_sorted_rows(
        spark.read.parquet(str(report)), "path", "records", "damage"
    )
    outcomes = [
        (record_count, error is not None) for _, record_count, error in report_rows
    ]
    assert outcomes == [(1, True), (0, True), (2, False), (1, True)]
    assert collect_sorted_rows(
        read_warcs(list_archive_files(spark, str(target))), "url", "record_type"
    ) == [
        ("http://cut.example/a", "response"),
        ("http://sound.example/a", "revisit"),
        ("http://sound.example/b", "response"),
        ("http://zip.example/a", "revisit"),
    ]
