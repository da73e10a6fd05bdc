"""Vectorised word tokenisation, and hashing of words and n-grams."""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postlens.llm.batches import counts_to_bounds, lists, pack_arrays, concat_ranges

SPACE = ord(" ")

# The increment and the two multipliers of the SplitMix64 generator; all are odd.
GOLDEN = 0x9E3779B97F4A7C15
MIX_A = 0xBF58476D1CE4E5B9
MIX_B = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_ASCII_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else SPACE for b in range(256)
)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser, so each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(MIX_A)
    values = (values ^ (values >> 27)) * np.uint64(MIX_B)
    return values ^ (values >> 31)


def eight_byte_windows(data: bytes | np.ndarray) -> np.ndarray:
    """Return a sliding view of `data` with one little-endian uint64 per byte offset."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def sequence_hashes(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, base: int = MIX_A
) -> np.ndarray:
    """Compute a polynomial hash of `lengths` consecutive hashes from each start, in O(1) each."""
    powers = np.full(len(hashes), base, np.uint64).cumprod()
    inverse_powers = np.full(len(hashes), pow(base, -1, 2**64), np.uint64).cumprod()
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )


class Words(NamedTuple):
    """A batch of tokenised texts, stored as offsets into one byte buffer.

    Word i is `data[starts[i]:ends[i]]`; text j spans the words `bounds[j]:bounds[j + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        chunk_counts = (lengths + 7) // 8
        offsets = 8 * concat_ranges(0, chunk_counts)
        remaining_bytes = np.repeat(lengths, chunk_counts) - offsets
        values = eight_byte_windows(self.data)[
            np.repeat(self.starts, chunk_counts) + offsets
        ]
        values &= _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        values += remaining_bytes.astype(np.uint64) * np.uint64(GOLDEN)
        return np.add.reduceat(mix64(values), counts_to_bounds(chunk_counts)[:-1])

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each n-gram. N-grams never span texts."""
        counts = np.maximum(self.counts() - n + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )

    def values(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return pack_arrays(
            self.data[~_is_space(self.data)], counts_to_bounds(self.ends - self.starts)
        )

    def joined(self, indices: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Join the words at `indices` with single spaces, one byte string per range in `bounds`."""
        return pc.binary_join(lists(self.values().take(indices), bounds), b" ")

    def sequence_numbers(self, n: int) -> np.ndarray:
        """Return a collision-free ID for the sequence of `n` words starting at each word.

        Uses prefix doubling (Karp, Miller and Rosenberg, 1972): each sequence is identified by the
        IDs of two shorter sequences that cover it, so the cost is logarithmic in `n`.
        """
        ids = _dictionary_indices(self.values())
        prefix_length = 1
        while prefix_length < n:
            step = min(prefix_length, n - prefix_length)
            ids = _dictionary_indices(pa.array(ids[:-step] << 32 | ids[step:]))
            prefix_length += step
        return ids


def _dictionary_indices(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: Sequence[bytes]) -> Words:
    """Split texts on ASCII whitespace (space, and tab through carriage return)."""
    data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
    is_space = _is_space(data)
    starts, ends = (
        (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    text_starts = counts_to_bounds([len(text) + 1 for text in texts])
    return Words(data, starts, ends, np.searchsorted(starts, text_starts))


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes. The column must not contain nulls."""
    return texts.cast(pa.binary()).to_pylist()


def to_normalized_bytes(texts: pa.Array) -> list[bytes]:
    """Like `to_utf8_bytes`, but with NFKC normalisation and case folding.

    Punctuation and symbols are replaced with spaces.
    """
    casefolded = [
        unicodedata.normalize("NFKC", text).casefold() for text in texts.to_pylist()
    ]
    cleaned = pc.replace_substring_regex(
        pa.array(casefolded, pa.string()), _NON_ASCII_PUNCTUATION, " "
    )
    return [
        text.translate(_ASCII_PUNCTUATION_TO_SPACE) for text in to_utf8_bytes(cleaned)
    ]
