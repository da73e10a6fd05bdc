"""Byte-level BPE encoding, decoding and incremental re-encoding of edited documents."""

import hashlib
import os
import re
from base64 import b64decode
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from postlens.filesystem import Location
from postlens.llm.batches import (
    Batches,
    blocks,
    counts_to_bounds,
    lists,
    map_task,
    pack_arrays,
    unpack_arrays,
)
from postlens.llm.corpus import select_texts
from postlens.llm.prefix_bpe import PrefixEncoder

Ranks = dict[bytes, int]

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

_ENCODED_SCHEMA = "doc_id BIGINT, ids ARRAY<INT>"
_ENCODE_BLOCK_BYTES = 2**21

# The pre-tokenizer splits between a visible ASCII character and a space regardless of context.
_PIECE_END = re.compile(rb"[!-~] ")
_LAST_PIECE_END = re.compile(rb".*[!-~] ", re.DOTALL)


def read_ranks(spark: SparkSession, path: str | None = None) -> Ranks:
    """Load BPE ranks from a `.tiktoken` file with one base64 token and its rank per line.

    Defaults to `DEFAULT_RANKS_FILE` under the `TOKENIZER_DIR` environment variable. Executors do
    not need access to the file. A path without a URI scheme is local to the driver.
    """
    path = path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_RANKS_FILE}"
    uri = path if urlsplit(path).scheme else f"file://{os.path.abspath(path)}"
    fields = Location(spark, uri).read_text().split()
    ranks = {
        b64decode(token): int(rank) for token, rank in zip(fields[::2], fields[1::2])
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} does not rank all 256 single bytes")
    return ranks


def encode(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Encode each (doc_id, text) row as (doc_id, ids), without special tokens.

    Null or empty text produces no tokens. Runtime is linear in text length, even without whitespace.
    Null and duplicate `doc_id` values are passed through.
    """
    ranks_bc = docs.sparkSession.sparkContext.broadcast(ranks)
    return map_task(
        select_texts(docs),
        lambda batches: _encode(batches, ranks_bc.value),
        _ENCODED_SCHEMA,
    )


def decode(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode each (doc_id, ids) row to (doc_id, decoded), treating null `ids` as empty.

    `decoded` is binary because tokens may end mid-character. It is null if any id is unknown.
    """
    ranks_bc = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode_partition(batches: Batches) -> Iterator[dict]:
        decoder = _Decoder(ranks_bc.value)
        for block in blocks(batches, by="ids"):
            yield {"doc_id": block["doc_id"], "decoded": decoder.texts(block["ids"])}

    return map_task(
        encoded.select("doc_id", "ids"),
        decode_partition,
        "doc_id BIGINT, decoded BINARY",
    )


def round_trip(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Return the output of `encode` plus n_tokens, ids_sha256 and decoded_sha256 for validation.

    The checksums cover the ids as little-endian 32-bit integers and the decoded bytes, respectively.
    """
    ranks_bc = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode_with_checksums(batches: Batches) -> Iterator[dict]:
        decoder = _Decoder(ranks_bc.value)
        for encoded in _encode(batches, ranks_bc.value):
            id_arrays = [
                ids.astype("<u4")
                for ids in encoded["ids"].to_numpy(zero_copy_only=False)
            ]
            decoded = decoder.texts(encoded["ids"]).to_pylist()
            yield encoded | {
                "n_tokens": [len(ids) for ids in id_arrays],
                "ids_sha256": [hashlib.sha256(ids).hexdigest() for ids in id_arrays],
                "decoded_sha256": [
                    hashlib.sha256(data).hexdigest() for data in decoded
                ],
            }

    schema = (
        f"{_ENCODED_SCHEMA}, n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING"
    )
    return map_task(select_texts(docs), encode_with_checksums, schema)


def apply_edits(edits: DataFrame, ranks: Ranks) -> DataFrame:
    """Apply the edit in each (doc_id, ids, start, end, replacement) row and return (doc_id, ids).

    `replacement` replaces the code points in [`start`, `end`). A null `start` or `end` means the
    end of the text, so setting both to null appends. Only the words around the edit are
    re-encoded, and the result is identical to encoding the full edited text.
    """
    ranks_bc = edits.sparkSession.sparkContext.broadcast(ranks)

    def edit_partition(batches: Batches) -> Iterator[dict]:
        encoder = PrefixEncoder(ranks_bc.value)
        decoder = _Decoder(ranks_bc.value)
        for block in blocks(batches, by="ids"):
            edit_rows = block.drop_columns("doc_id").to_pylist()
            prefixes, spans, suffixes = zip(
                *(_split_around_edit(decoder, **edit) for edit in edit_rows)
            )
            encoded = lists(
                *unpack_arrays(encoder.encode(pa.array(spans)), np.int32)
            ).to_pylist()
            edited_ids = [
                prefix + span + suffix
                for prefix, span, suffix in zip(prefixes, encoded, suffixes)
            ]
            yield {"doc_id": block["doc_id"], "ids": edited_ids}

    ids_expr = "coalesce(ids, array()) AS ids"
    replacement_expr = "coalesce(replacement, '') AS replacement"
    normalized_edits = edits.selectExpr(
        "doc_id", ids_expr, "start", "end", replacement_expr
    )
    return map_task(normalized_edits, edit_partition, _ENCODED_SCHEMA)


def _encode(batches: Batches, ranks: Ranks) -> Iterator[dict]:
    """Encode each distinct segment once per block, then reassemble the ids for each document."""
    encoder = PrefixEncoder(ranks)
    for block in blocks(batches, size=_ENCODE_BLOCK_BYTES):
        segments, doc_bounds = _split_segments(block["text"])
        dict_array = segments.dictionary_encode()
        encoded = encoder.encode(dict_array.dictionary)
        ids, segment_bounds = unpack_arrays(encoded.take(dict_array.indices), np.int32)
        yield {"doc_id": block["doc_id"], "ids": lists(ids, segment_bounds[doc_bounds])}


def _split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split at guaranteed pre-token boundaries; return the segments and each text's offset in them.

    Splits occur at every `_PIECE_END` and between an ASCII letter and a following ASCII non-letter.
    """
    data, text_starts = unpack_arrays(texts, np.uint8)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[:-1] >= ord("!")) & (data[:-1] <= ord("~")) & (data[1:] == ord(" "))
    )
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[text_starts] = True
    bounds = np.flatnonzero(is_boundary)
    return pack_arrays(data, bounds).cast(pa.string()), np.searchsorted(
        bounds, text_starts
    )


class _Decoder:
    """Vectorized lookup from token ids to bytes. Unknown ids decode to null."""

    def __init__(self, ranks: Ranks):
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary()
        )

    def tokens(self, ids: np.ndarray) -> pa.Array:
        return self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )

    def texts(self, id_lists: pa.ListArray) -> pa.Array:
        bounds = counts_to_bounds(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        tokens = self.tokens(id_lists.flatten().fill_null(-1).to_numpy())
        return pc.binary_join(lists(tokens, bounds), b"")


def _split_around_edit(
    decoder: _Decoder,
    ids: list[int],
    start: int | None,
    end: int | None,
    replacement: str,
) -> tuple[list[int], str, list[int]]:
    """Return the unchanged prefix ids, the edited text to re-encode and the unchanged suffix ids."""
    values, token_starts = unpack_arrays(
        decoder.tokens(np.array(ids, np.int32)), np.uint8
    )
    data = values.tobytes()
    text = data.decode()
    start_byte, end_byte = (len(text[:position].encode()) for position in (start, end))
    end_byte = max(start_byte, end_byte)
    before = _LAST_PIECE_END.match(data, 0, start_byte)
    after = _PIECE_END.search(data, end_byte)
    left = before.end() - 1 if before else 0
    right = after.end() - 1 if after else len(data)
    edited_span = (
        data[left:start_byte].decode() + replacement + data[end_byte:right].decode()
    )
    prefix_end, suffix_start = np.searchsorted(token_starts, [left, right])
    return ids[:prefix_end], edited_span, ids[suffix_start:]
