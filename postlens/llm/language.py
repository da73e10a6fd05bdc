"""Compression-based language identification.

A text compresses best with a dictionary built from text in the same language. See Benedetto et al.,
"Language Trees and Zipping" (2002).
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    greatest,
    length,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from postlens.llm.batches import (
    Batches,
    blocks,
    counts_to_bounds,
    map_task,
    segment_sums,
)
from postlens.llm.corpus import select_texts
from postlens.llm.words import to_normalized_bytes
from postlens.scale.ordering import top_k

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Compress in chunks of this size, or a long text would match itself instead of the dictionary.
_PIECE_BYTES = 2_048
_COMPRESSION_LEVEL = 5


def fit_dictionaries(
    labeled_docs: DataFrame, sample_rows: int = 1_000, excerpt_chars: int = 256
) -> dict[str, bytes]:
    """Build a raw-content dictionary per language from (text, lang) rows, most frequent first.

    Each dictionary concatenates excerpts of `excerpt_chars` from up to `sample_rows` distinct
    texts. Texts and excerpts are sampled by text hash, so partitioning and duplicate rows do not
    affect a dictionary. Rows with a null language or no letters are ignored.
    """
    valid_docs = labeled_docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    valid_docs = valid_docs.withColumn("draw", shiftrightunsigned(xxhash64("text"), 1))
    lang_counts = valid_docs.groupBy("lang").agg(
        count("*").alias("rows"), count_distinct("draw")
    )
    languages = lang_counts.orderBy(desc("rows"), "lang").take(MAX_LANGUAGES + 1)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    if not languages:
        return {}

    # Hashes are uniform, so prefilter each language to the low end of the hash range before top-k.
    fractions = [(2 * sample_rows + 100) / n_distinct for _, _, n_distinct in languages]
    fraction = map_from_arrays(lit([row.lang for row in languages]), lit(fractions))[
        col("lang")
    ]
    start = col("draw") % greatest(length("text") - excerpt_chars, lit(1)) + 1
    excerpt = substring("text", start.cast("int"), excerpt_chars).alias("excerpt")
    candidates = valid_docs.filter(col("draw") < fraction * 2.0**63).select(
        "lang", "draw", excerpt
    )
    sample = top_k(candidates.distinct(), ["lang"], ["draw", "excerpt"], sample_rows)
    sorted_excerpts = sort_array(collect_list(struct("rank", "excerpt")))["excerpt"]
    excerpts = dict(sample.groupBy("lang").agg(sorted_excerpts).collect())
    return {
        row.lang: b"".join(_normalize_texts(pa.array(excerpts[row.lang])))
        for row in languages
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Return (doc_id, lang_pred, score, rejected) for each row of `docs`, using only its full text.

    `lang_pred` is the language whose dictionary gives the smallest compressed size; ties go to the
    first. `score` is the margin: the fraction of bytes saved relative to the runner-up, or 1 if
    there is only one dictionary. A row is `rejected` if its score is below `min_margin`.

    Null, empty or letterless texts are labeled `und`, score 0 and are rejected. With no
    dictionaries, all other texts are also `und` with score 0, but are not rejected because there
    is no evidence against them. Null and duplicate ids are passed through.
    """
    dictionaries_bc = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))

    def classify(batches: Batches) -> Iterator[dict]:
        languages = np.array(list(dictionaries_bc.value) or [UNDETERMINED], object)
        compressors = [
            _build_compressor(content) for content in dictionaries_bc.value.values()
        ]
        for block in blocks(batches):
            best_idx, margin = _find_best_compressor(
                compressors, _normalize_texts(block["text"])
            )
            has_letter = block["has_letter"].to_numpy(zero_copy_only=False)
            yield {
                "doc_id": block["doc_id"],
                "lang_pred": np.where(has_letter, languages[best_idx], UNDETERMINED),
                "score": margin * has_letter,
                "rejected": ~has_letter | ((margin < min_margin) & bool(compressors)),
            }

    texts = select_texts(docs).withColumn("has_letter", col("text").rlike(r"\p{L}"))
    schema = "doc_id BIGINT, lang_pred STRING, score DOUBLE, rejected BOOLEAN"
    return map_task(texts, classify, schema)


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Normalize case, punctuation and whitespace, which carry little language signal."""
    return [b" ".join([b"", *text.split(), b""]) for text in to_normalized_bytes(texts)]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_PIECE_BYTES,
        dict_size=len(content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _find_best_compressor(
    compressors: Sequence[zstandard.ZstdCompressor], texts: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the best compressor for each text, and its margin over the runner-up."""
    if len(compressors) < 2:
        return np.zeros(len(texts), int), np.full(len(texts), float(len(compressors)))
    chunk_starts = [range(0, len(text), _PIECE_BYTES) for text in texts]
    chunks = [
        text[i : i + _PIECE_BYTES]
        for text, starts in zip(texts, chunk_starts)
        for i in starts
    ]
    bounds = counts_to_bounds([len(starts) for starts in chunk_starts])
    chunk_sizes = np.array(
        [[len(c.compress(chunk)) for chunk in chunks] for c in compressors]
    )
    sizes = np.array([segment_sums(row, bounds) for row in chunk_sizes])
    smallest, runner_up = np.sort(sizes, axis=0)[:2]
    return sizes.argmin(axis=0), 1 - smallest / runner_up
