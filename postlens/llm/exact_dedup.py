"""Exact deduplication using content-defined chunking.

Texts are split at content-defined boundaries, and each distinct chunk gets an id that is verified
against its bytes. Two texts are equal if and only if their chunk id sequences are equal. Each chunk
is shuffled at most once per task, and full documents are never shuffled. See
Muthitacharoen et al., "A Low-bandwidth Network File System" (2001).
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    length,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
)

from postlens.llm.batches import map_in_blocks
from postlens.llm.corpus import deduplicate_by_id, select_texts
from postlens.llm.words import GOLDEN, eight_byte_windows, to_utf8_bytes
from postlens.scale.scratch import materialize
from postlens.scale.skew import lookup_join, salted_join

WHITE_SPACE = b" \t\n\v\f\r"


def exact_duplicates(
    docs: DataFrame, chunk_bytes: int = 2_048, digest_bits: int = 63
) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, text_sha256) for each (doc_id, text) document.

    Texts are compared and hashed into `text_sha256` with ASCII whitespace removed. Each duplicate
    group keeps the text with the most code points, with ties broken by smallest `doc_id`.
    `chunk_bytes` and `digest_bits` only affect performance, since hash collisions are resolved.

    Null, empty and blank texts are all duplicates of each other. Rows with a null id are dropped
    and the rest are deduplicated by id (see `deduplicate_by_id`).
    """
    chunks = _chunk_documents(
        deduplicate_by_id(select_texts(docs)), chunk_bytes, digest_bits
    )
    chunk_sequences = materialize(_build_chunk_sequences(chunks))
    canonical_id = min_by("doc_id", struct(-col("n_chars"), "doc_id"))
    groups = chunk_sequences.groupBy("recipe").agg(
        canonical_id.alias("keeper"), count("*").alias("members")
    )
    duplicate_groups = materialize(groups.filter("members > 1"))
    keep_id = coalesce("keeper", "doc_id")
    return salted_join(
        chunk_sequences, duplicate_groups, ["recipe"], "left", spread=["doc_id"]
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("members", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        "text_sha256",
    )


def split_into_chunks(data: bytes, chunk_bytes: int) -> Iterator[bytes]:
    """Split `data` into content-defined chunks, so that an edit only changes nearby chunks.

    Boundaries follow 8-byte windows whose hash is below a threshold. Chunk sizes range from 1/4 to
    4 times `chunk_bytes`, though the last may be shorter. Empty input yields one empty chunk.
    """
    hashes = eight_byte_windows(data) * np.uint64(GOLDEN)
    boundaries = np.append(np.flatnonzero(hashes < 2**64 // chunk_bytes) + 8, len(data))
    start = 0
    while True:
        min_end = min(start + chunk_bytes // 4 + 1, len(data))
        end = min(
            int(boundaries[boundaries.searchsorted(min_end)]), start + 4 * chunk_bytes
        )
        yield data[start:end]
        if end == len(data):
            return
        start = end


def _chunk_documents(texts: DataFrame, chunk_bytes: int, digest_bits: int) -> DataFrame:
    def chunk_block(block: pa.RecordBatch) -> list[dict]:
        rows = []
        for metadata, text in zip(
            block.drop_columns("text").to_pylist(), to_utf8_bytes(block["text"])
        ):
            data = text.translate(None, WHITE_SPACE)
            metadata["text_sha256"] = hashlib.sha256(data).hexdigest()
            for position, chunk in enumerate(split_into_chunks(data, chunk_bytes)):
                digest = xxhash.xxh3_64_intdigest(chunk) >> (64 - digest_bits)
                rows.append(
                    {**metadata, "place": position, "digest": digest, "chunk": chunk}
                )
        return rows

    return map_in_blocks(
        texts.withColumn("n_chars", length("text")),
        chunk_block,
        "doc_id BIGINT, n_chars INT, text_sha256 STRING, place INT, digest BIGINT, chunk BINARY",
    )


def _build_chunk_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per document with its ordered chunk ids in the `recipe` column.

    A chunk's id is its digest. If a byte comparison reveals a hash collision, the chunk's index
    among the colliding chunks is appended.
    """
    collisions = (
        chunks.groupBy("digest")
        .agg(collect_set("chunk").alias("contents"))
        .filter(size("contents") > 1)
        .select("digest", posexplode(sort_array("contents")).alias("variant", "chunk"))
    )
    resolved = lookup_join(
        chunks, collisions, ["digest", "chunk"], "left", spread=["doc_id"]
    )
    entry = struct(
        "place", concat_ws(".", F.hex("digest"), "variant").alias("identifier")
    )
    chunk_sequence = array_join(sort_array(collect_list(entry))["identifier"], " ")
    return resolved.groupBy("doc_id", "n_chars", "text_sha256").agg(
        chunk_sequence.alias("recipe")
    )
