"""Local alignment of word sequences (Smith and Waterman, 1981)."""

from typing import NamedTuple

import numpy as np

# Scores for a matching word, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """The highest-scoring span of a passage, as word offsets `[start, end)`."""

    points: int
    start: int
    end: int


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment of two sequences, using O(len(passage)) memory."""
    score, query_end, end = _find_best_cell(query, passage)
    _, _, length = _find_best_cell(query[:query_end][::-1], passage[:end][::-1])
    return Alignment(score, end - length, end)


def score_upper_bound(query: np.ndarray, passage: np.ndarray) -> int:
    """Compute a cheap upper bound on the `align` score by ignoring the query's word order."""
    sorted_query = np.sort(query)
    in_query = sorted_query.searchsorted(passage, "right") > sorted_query.searchsorted(
        passage
    )
    prefix_sums = np.append(0, np.where(in_query, MATCH, max(MISMATCH, GAP)).cumsum())
    return int((prefix_sums - np.minimum.accumulate(prefix_sums)).max())


def _find_best_cell(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the alignment matrix's maximum score and the row and column where it first occurs."""
    row = np.zeros(len(passage) + 1, np.int64)
    gap_penalties = GAP * np.arange(len(row))
    best = (0, 0, 0)
    for row_idx, word in enumerate(query, 1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        # Horizontal gap scores depend on the previous cell; a running maximum vectorises this.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        col_idx = int(row.argmax())
        if row[col_idx] > best[0]:
            best = (int(row[col_idx]), row_idx, col_idx)
    return best
