"""Byte-level BPE by dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). So among the
tokens that a prefix ends with, exactly one can follow the last token of the preceding prefix. A
table of these last tokens encodes every prefix, and appends or edits after an entry leave it valid.
"""

import math
from collections.abc import Callable
from functools import cache, lru_cache, partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from postlens.llm.batches import counts_to_bounds, pack_arrays, unpack_arrays

# Pre-tokenization pattern: splits a text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Fast path: most encoder inputs are a single word and need no splitting.
_ONE_WORD = r"^ ?\p{L}+$"

# Leading bytes per piece that are encoded in the vectorized pass. `extend` handles the remainder.
_COMMON_BYTES = 48
_PAIR_CACHE_SIZE = 250_000


class PrefixEncoder:
    """BPE encoder. `ranks` maps each token to its id, which is also its merge rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._split = regex.compile(SPLIT_PATTERN).findall
        # A zero-length sentinel token serves as the last token of the empty prefix.
        self._nothing = max(ranks.values()) + 1
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = [
            tokens_by_id.get(rank, b"") for rank in range(self._nothing + 1)
        ]
        self._lengths = np.array([len(token) for token in self._tokens])

        # Index every token suffix, keyed by its first byte and the index of the remaining suffix.
        suffixes = {b"": 0}
        for token in ranks:
            for start in range(len(token)):
                suffixes.setdefault(token[start:], len(suffixes))
        keys = [
            256 * suffixes[suffix[1:]] + suffix[0] if suffix else -1
            for suffix in suffixes
        ]
        self._endings = pd.Index(keys)
        self._ending_ids = np.array([ranks.get(suffix, -1) for suffix in suffixes])

        # The caches hold no reference to the encoder, so they are freed as soon as its task ends.
        is_valid = partial(
            _is_valid_token_pair,
            ranks,
            self._tokens,
            cache(partial(_find_merge_pair, ranks)),
        )
        self._can_follow = lru_cache(_PAIR_CACHE_SIZE)(is_valid)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text as 32-bit integers, packed with `pack_arrays`."""
        rows = zip(
            np.asarray(texts), np.asarray(pc.match_substring_regex(texts, _ONE_WORD))
        )
        pretokenized = [
            (text,) if is_word else self._split(text) for text, is_word in rows
        ]
        pieces = pa.array(pretokenized, pa.list_(pa.binary()))
        distinct = pieces.flatten().dictionary_encode()
        encoded = self._encode_pieces(distinct.dictionary).take(distinct.indices)
        ids, starts = unpack_arrays(encoded, np.int32)
        return pack_arrays(ids, starts[pieces.offsets.to_numpy()])

    def extend(self, table: list[int], data: bytes) -> None:
        """Extend `table` in place so that entry i is the last token of `data[: i + 1]`.

        Existing entries remain valid after an append. After an edit, they are valid up to the edit.
        """
        for end in range(len(table) + 1, len(data) + 1):
            for start in reversed(range(end)):
                prev_token = table[start - 1] if start else self._nothing
                token = self._ranks.get(data[start:end])
                if token is not None and self._can_follow(prev_token << 32 | token):
                    table.append(token)
                    break

    def read_ids(self, tables: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Recover the token ids from each table by backtracking from its last entry."""
        is_token_end = np.zeros(len(tables), bool)
        starts, positions = bounds[:-1], bounds[1:] - 1
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self._lengths[tables[positions]]
            starts, positions = (
                starts[positions >= starts],
                positions[positions >= starts],
            )
        return pack_arrays(
            tables[is_token_end].astype(np.int32),
            counts_to_bounds(is_token_end)[bounds],
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        data, bounds = unpack_arrays(pieces, np.uint8)
        tables = np.zeros(len(data), np.int64)
        starts, ends = bounds[:-1], bounds[1:]
        for size in range(1, _COMMON_BYTES + 1):
            self._fill_in(tables, data, starts + size - 1, size)
            starts, ends = starts[ends - starts > size], ends[ends - starts > size]
        for start, end in zip(starts, ends):
            table = tables[start : start + _COMMON_BYTES].tolist()
            self.extend(table, data[start:end].tobytes())
            tables[start:end] = table

        # A piece in the vocabulary encodes as a single token, even if no merges produce it.
        vocab_ids = pc.index_in(pieces, pa.array(self._tokens)).fill_null(-1).to_numpy()
        tables[bounds[1:][vocab_ids >= 0] - 1] = vocab_ids[vocab_ids >= 0]
        return self.read_ids(tables, bounds)

    def _fill_in(
        self, tables: np.ndarray, data: np.ndarray, positions: np.ndarray, size: int
    ) -> None:
        """Run one vectorized step of `extend` on the `size`-byte prefixes ending at `positions`."""
        suffixes, length = np.zeros_like(positions), 0
        while len(positions):
            suffixes = self._endings.get_indexer(
                256 * suffixes + data[positions - length]
            )
            length += 1
            tokens = self._ending_ids[suffixes]
            is_valid = tokens >= 0
            prev_tokens = (
                tables[positions[is_valid] - length] if length < size else self._nothing
            )
            codes, pairs = pd.factorize(prev_tokens << 32 | tokens[is_valid])
            is_valid[is_valid] = np.fromiter(
                map(self._can_follow, pairs.tolist()), bool
            )[codes]
            tables[positions[is_valid]] = tokens[is_valid]
            positions = positions[~is_valid]
            suffixes = suffixes[~is_valid]


def _find_merge_pair(ranks: dict[bytes, int], token: bytes) -> list[bytes] | None:
    """Return the two tokens whose merge produces `token`, or None if merges cannot reach it."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        merge_ranks = [
            ranks.get(left + right, math.inf) for left, right in pairwise(parts)
        ]
        if min(merge_ranks) == math.inf:
            return None
        index = merge_ranks.index(min(merge_ranks))
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts


def _is_valid_token_pair(
    ranks: dict[bytes, int], tokens: list[bytes], halves: Callable, pair: int
) -> bool:
    """Return whether the two token ids packed into `pair` are the BPE encoding of their bytes.

    Undoes their merges in reverse order. The pair is invalid if, at any step, the two parts at the
    boundary could have merged before the merge that consumed one of them.
    """
    left = tokens[pair >> 32]
    right = tokens[pair & 0xFFFFFFFF]
    if halves(right) is None:
        return False
    rank_limit = math.inf
    while left and ranks.get(left + right, math.inf) >= rank_limit:
        if len(right) > 1 and (len(left) == 1 or ranks[right] >= ranks[left]):
            # Equal ranks merge leftmost first, so a merge across the boundary would win a tie here.
            rank_limit = ranks[right] + 1
            right = halves(right)[0]
        elif len(left) > 1:
            rank_limit, left = ranks[left], halves(left)[1]
        else:
            return True
    return not left
