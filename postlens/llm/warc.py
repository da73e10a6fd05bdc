"""Convert a collection of legacy ARC files to WARC, deduplicating payloads.

The files are read twice. The first pass reads capture metadata, from which Spark identifies the
revisits. The second streams each file into its WARC file. Payloads are never shuffled.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, concat, count, lit, min_by, struct

from postlens.filesystem import Location, create_in_task, new_folder, open_on_executor
from postlens.llm.archive_formats import (
    CORRUPT_ARCHIVE_ERRORS,
    REVISIT_PROFILE,
    ArchiveError,
    Capture,
    read_arc,
    read_warc,
    record_id,
    sha1_base32,
    split_http,
    build_warc_record,
)
from postlens.llm.batches import Batches, map_task
from postlens.scale.scratch import materialize
from postlens.scale.skew import salted_join, force_repartition

_RECORDS_PER_BATCH = 256
_HTTP_RESPONSE = "application/http; msgtype=response"


def list_archive_files(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> DataFrame:
    """Recursively list (path) for files in `folder` matching `pattern`, without opening them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.option("pathGlobFilter", pattern).load(folder).select("path")


def convert_arcs(
    arcs: DataFrame,
    folder: str,
    priority: Column | None = None,
    min_revisit_bytes: int = 0,
    salvage: bool = False,
) -> DataFrame:
    """Write a WARC file for each ARC file (path) into a new `folder`; return (path, warc, records).

    Every capture becomes one record, with a generated id, an ISO timestamp and SHA-1 digests. Its
    type is `response` if it contains an HTTP response and `resource` otherwise. Among identical
    payloads of at least `min_revisit_bytes`, all but the original become a `revisit` of it.

    The original is the capture with the smallest `priority`, an expression over url, date and
    http_head that defaults to the date. Ties are broken by path, then record index. Empty payloads
    get no special handling. Null and duplicate paths are skipped. A malformed file raises an
    `ArchiveError` with its path, and `folder` is published only on success. With `salvage`, such a
    file is instead converted up to its first unreadable record, and an extra `damage` column holds
    the error message.
    """
    spark = arcs.sparkSession
    arcs = arcs.select("path").dropna().distinct()
    with new_folder(spark, folder) as staging:
        sort_key = struct(
            col("date") if priority is None else priority, "path", "place"
        )
        revisits = _find_revisits(
            _read_capture_metadata(arcs, salvage), sort_key, min_revisit_bytes
        )
        staging_uri = staging.uri
        written = _flat_map_files(
            arcs.join(revisits, "path", "left"),
            lambda path, revisits: [
                _convert_file(_ArcFile(path, salvage), revisits or [], staging_uri)
            ],
            "path STRING, warc STRING, records BIGINT, damage STRING",
        )
        written = materialize(written if salvage else written.drop("damage"))
    output_uri = Location(spark, folder).uri
    return written.withColumn("warc", concat(lit(f"{unquote(output_uri)}/"), "warc"))


def read_warcs(warcs: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read WARC files (path) into one row per capture record, verifying digests while reading.

    The columns are record_id, record_type, url, date, refers_to, http_head, payload_digest,
    stored_bytes and payload. A revisit stores no payload, but has its original's digest.
    """

    def read_records(path: str) -> Iterator[dict]:
        with open_on_executor(_path_to_uri(path)) as file:
            for fields, block in read_warc(file):
                if fields.get("warc-type") in ("response", "resource", "revisit"):
                    yield _record_to_row(fields, block, with_payload)

    return _flat_map_files(
        warcs.select("path").dropna(),
        read_records,
        "record_id STRING, record_type STRING, url STRING, date STRING, refers_to STRING, "
        "http_head STRING, payload_digest STRING, stored_bytes BIGINT, payload BINARY",
    )


def _path_to_uri(path: str) -> str:
    return quote(path, safe="/:@")


@dataclass
class _ArcFile:
    """ARC file reader. With `salvage`, it stops at corrupt data and saves the error in `damage`."""

    path: str
    salvage: bool
    damage: str | None = None

    def captures(self) -> Iterator[Capture]:
        with open_on_executor(_path_to_uri(self.path)) as file:
            try:
                yield from read_arc(file)
            except CORRUPT_ARCHIVE_ERRORS as error:
                if not self.salvage:
                    raise
                self.damage = str(error)


def _flat_map_files(
    files: DataFrame, func: Callable[..., Iterable[dict]], columns: str
) -> DataFrame:
    """Repartition the files across all tasks and stream the rows that `func` returns for each."""

    def process_partition(batches: Batches) -> Iterator[list[dict]]:
        for file in (file for batch in batches for file in batch.to_struct_array()):
            try:
                rows = iter(func(**file.as_py()))
                while chunk := list(islice(rows, _RECORDS_PER_BATCH)):
                    yield chunk
            except CORRUPT_ARCHIVE_ERRORS as error:
                raise ArchiveError(f"{file['path']}: {error}") from error

    return map_task(force_repartition(files, ["path"]), process_partition, columns)


def _capture_id(path: str, index: int) -> str:
    return record_id(f"{path}#{index}")


def _read_capture_metadata(arcs: DataFrame, salvage: bool) -> DataFrame:
    def read_metadata(path: str) -> Iterator[dict]:
        for index, capture in enumerate(_ArcFile(path, salvage).captures()):
            yield {
                "path": path,
                "place": index,
                "url": capture.url,
                "date": capture.date,
                "http_head": capture.head.decode("latin-1"),
                "digest": sha1_base32(capture.payload),
                "size": len(capture.payload),
            }

    return _flat_map_files(
        arcs,
        read_metadata,
        "path STRING, place BIGINT, url STRING, date STRING, http_head STRING, "
        "digest STRING, size BIGINT",
    )


def _find_revisits(captures: DataFrame, sort_key: Column, min_bytes: int) -> DataFrame:
    """Return (path, revisits): each file's duplicate-payload captures and their originals."""
    source = struct("path", "place", "url", "date").alias("source")
    eligible = captures.filter(col("size") >= min_bytes)
    eligible = materialize(
        eligible.select("digest", "size", source, sort_key.alias("order"))
    )
    payloads = eligible.groupBy("digest", "size").agg(
        min_by("source", "order").alias("original"), count("*").alias("captures")
    )
    duplicates = materialize(payloads.filter("captures > 1"))
    return (
        salted_join(eligible, duplicates, ["digest", "size"], spread=["source"])
        .filter("source != original")
        .groupBy("source.path")
        .agg(collect_list(struct("source.place", "original")).alias("revisits"))
    )


def _convert_file(arc: _ArcFile, revisits: list[dict], folder_uri: str) -> dict:
    path = arc.path
    originals = {revisit["place"]: revisit["original"] for revisit in revisits}
    source_name = path.rpartition("/")[2]
    stem = source_name.removesuffix(".gz").removesuffix(".arc")
    name = f"{stem}-{sha1_base32(path.encode())[:16]}.warc.gz"
    info_id, index = record_id(path), -1
    with create_in_task(f"{folder_uri}/{quote(name)}") as warc:
        for index, capture in enumerate(arc.captures()):
            if index == 0:
                warc.write(
                    _build_warcinfo_record(info_id, name, source_name, capture.date)
                )
            ids = {
                "WARC-Record-ID": _capture_id(path, index),
                "WARC-Warcinfo-ID": info_id,
            }
            warc.write(_build_capture_record(capture, ids, originals.get(index)))
    return {"path": path, "warc": name, "records": index + 1, "damage": arc.damage}


def _build_warcinfo_record(
    info_id: str, name: str, source_name: str, date: str
) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": info_id,
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    body = (
        f"format: WARC File Format 1.1\r\ndescription: converted from {source_name}\r\n"
    )
    return build_warc_record(fields, body.encode())


def _build_capture_record(
    capture: Capture, ids: dict[str, str], original: dict | None
) -> bytes:
    fields = {
        "WARC-Type": "response" if capture.head else "resource",
        **ids,
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.url,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(capture.payload)}",
        "Content-Type": _HTTP_RESPONSE if capture.head else capture.content_type,
    }
    if capture.address not in ("0.0.0.0", "-"):
        fields["WARC-IP-Address"] = capture.address
    if original is None:
        return build_warc_record(fields, capture.head + capture.payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _capture_id(original["path"], original["place"]),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return build_warc_record(fields | revisit_fields, capture.head)


def _record_to_row(fields: dict[str, str], block: bytes, with_payload: bool) -> dict:
    head, payload = split_http(block)
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    if fields["warc-type"] != "revisit":
        expected, digest = digest, sha1_base32(payload)
        if algorithm == "sha1" and len(expected) == len(digest) and expected != digest:
            raise ArchiveError(
                f"the payload of {fields.get('warc-record-id')} is damaged"
            )
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to": fields.get("warc-refers-to"),
        "http_head": head.decode("latin-1"),
        "payload_digest": digest,
        "stored_bytes": len(payload),
        "payload": payload if with_payload else None,
    }
