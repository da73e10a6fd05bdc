"""Read ARC files (versions 1 and 2), and read and write WARC 1.1 records."""

import gzip
import hashlib
import io
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO, NamedTuple

# Record header fields by ARC format version.
ARC_FIELDS = {
    b"1": ("url", "address", "date", "content_type", "length"),
    b"2": (
        *("url", "address", "date", "content_type"),
        *("status", "checksum", "location", "offset", "filename", "length"),
    ),
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_LENGTH = re.compile(r"[0-9]{1,18}")
# A corrupt header may declare any length, so read in chunks instead of allocating it up front.
_BYTES_PER_READ = 2**24


class ArchiveError(ValueError):
    """Raised when an ARC or WARC file is malformed."""


# Exceptions raised when reading a corrupt file. Storage failures are not included.
CORRUPT_ARCHIVE_ERRORS = (ArchiveError, EOFError, gzip.BadGzipFile, zlib.error)


class Capture(NamedTuple):
    """A response captured from a URL. `head` holds the HTTP status line and headers, if any."""

    url: str
    address: str
    date: str
    content_type: str
    head: bytes
    payload: bytes


def sha1_base32(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as used in web archives."""
    return b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def record_id(name: str) -> str:
    """Derive a deterministic WARC record ID from `name`, so reruns produce the same IDs."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into head and payload. Non-HTTP blocks get an empty head."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    blank_line = _BLANK_LINE.search(block)
    head_end = blank_line.end() if blank_line else len(block)
    return block[:head_end], block[head_end:]


def read_arc(file: BinaryIO) -> Iterator[Capture]:
    """Yield captures from an uncompressed or gzipped ARC file.

    Each version block sets the header format for subsequent records, so files of different
    versions can be concatenated. Record boundaries are determined solely by declared lengths.
    """
    stream = _open_decompressed(file)
    field_names = None
    for line in iter(stream.readline, b""):
        if not (header := line.decode(errors="replace").strip()):
            continue
        block = _read_exactly(stream, header.rpartition(" ")[2], header)
        if header.startswith("filedesc://"):
            field_names = ARC_FIELDS.get(block.partition(b" ")[0])
        elif field_names is None:
            raise ArchiveError(
                f"no version block of a known version precedes {header[:200]!r}"
            )
        else:
            yield _parse_capture(header, field_names, block)


def _parse_capture(header: str, field_names: tuple[str, ...], block: bytes) -> Capture:
    try:
        # Split from the right because early crawlers left unescaped spaces in URLs.
        values = dict(
            zip(field_names, header.rsplit(" ", len(field_names) - 1), strict=True)
        )
        digits = values["date"].ljust(14, "0")
        date = datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]}").isoformat() + "Z"
    except ValueError as error:
        raise ArchiveError(f"unreadable header line {header[:200]!r}") from error
    url = values["url"].replace(" ", "%20")
    return Capture(
        url, values["address"], date, values["content_type"], *split_http(block)
    )


def build_warc_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Encode a WARC record as a separate gzip member, so readers can seek to any record."""
    computed = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    headers = "".join(
        f"{name}: {value}\r\n" for name, value in {**fields, **computed}.items()
    )
    return gzip.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (headers.encode(), block), 1, mtime=0
    )


def read_warc(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each WARC record's header fields (with lowercase names) and content block."""
    stream = _open_decompressed(file)
    for version_line in iter(stream.readline, b""):
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ArchiveError(f"expected a record, found {version_line[:200]!r}")
        fields = {}
        while line := stream.readline().decode(errors="replace").strip():
            name, _, value = line.partition(":")
            fields[name.lower()] = value.strip()
        yield fields, _read_exactly(
            stream, fields.get("content-length", ""), str(fields)
        )


def _open_decompressed(file: BinaryIO) -> BinaryIO:
    buffered = io.BufferedReader(file, 2**20)
    is_gzipped = buffered.peek(2).startswith(_GZIP_MAGIC)
    return gzip.GzipFile(fileobj=buffered, mode="rb") if is_gzipped else buffered


def _read_exactly(stream: BinaryIO, declared_length: str, header: str) -> bytes:
    if not _LENGTH.fullmatch(declared_length):
        raise ArchiveError(f"no length in {header[:200]!r}")
    chunks, remaining = [], int(declared_length)
    while remaining:
        if not (chunk := stream.read(min(remaining, _BYTES_PER_READ))):
            raise ArchiveError(f"the file ends inside the record {header[:200]!r}")
        chunks.append(chunk)
        remaining -= len(chunk)
    return b"".join(chunks)
