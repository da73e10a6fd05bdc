"""Shingle sets, MinHash signatures, and Bayesian pruning of candidate pairs.

See Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search"
(2012).
"""

import math

import numpy as np

from postlens.llm.batches import counts_to_bounds, concat_ranges, run_bounds
from postlens.llm.words import Words, mix64, sequence_hashes

# Storage type for MinHash values. Collisions can only overestimate a pair's similarity.
SIGNATURE_DTYPE = np.dtype(np.uint16)

_VALUES_PER_PRUNING_STEP = 32
_MAX_BAND_VALUES = 8
# Use the longest bands for which a pair at the threshold has at least this match rate per band.
_BAND_AGREEMENT = 0.3
_SHINGLES_PER_BATCH = 2_048


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct `size`-word shingles, and the per-text bounds.

    A text with fewer than `size` words yields one shingle, and a text with no words yields none.
    """
    lengths = np.minimum(words.counts(), size)
    counts = words.counts() - lengths + (lengths > 0)
    text_idx = np.repeat(np.arange(len(counts)), counts)
    hashes = sequence_hashes(
        words.hashes(), concat_ranges(words.bounds[:-1], counts), lengths[text_idx]
    )
    bounds = counts_to_bounds(counts)
    for text_hashes in np.split(hashes, bounds[1:-1]):
        text_hashes.sort()
    distinct_idx = run_bounds(text_idx, hashes)[:-1]
    return hashes[distinct_idx], np.searchsorted(distinct_idx, bounds)


def overlaps(
    shingles: np.ndarray, bounds: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the exact intersection size of each pair of shingle sets `a[i]` and `b[i]`."""
    n_sets = len(bounds) - 1
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_bounds(shingles[order]))
    set_idx = np.repeat(np.arange(n_sets), np.diff(bounds))[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    starts = counts_to_bounds(doc_freqs)

    (left, a), (right, b) = (np.unique(side, return_inverse=True) for side in (a, b))
    intersection_sizes = np.zeros((len(left), len(right)))
    for offset in range(0, len(doc_freqs), _SHINGLES_PER_BATCH):
        batch_freqs = doc_freqs[offset : offset + _SHINGLES_PER_BATCH]
        columns = np.repeat(np.arange(len(batch_freqs)), batch_freqs)
        incidence = np.zeros((n_sets, len(batch_freqs)), np.float32)
        incidence[set_idx[starts[offset] : starts[offset] + len(columns)], columns] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return intersection_sizes[a, b].astype(np.int64)


def posterior_tail_probability(
    threshold: float, n_matches: int, n_compared: int
) -> float:
    """Return the posterior probability that similarity >= `threshold`, under a uniform prior.

    The posterior is a beta distribution, whose tail equals this binomial sum.
    """
    n = n_compared + 1
    return sum(
        math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
        for k in range(n_matches + 1)
    )


class MinHashTest:
    """MinHash signatures, LSH bands and pruning cutoffs for a similarity threshold.

    `tolerance` is both the probability that a pair at the threshold matches in no band, and the
    posterior probability below which a pair is pruned.
    """

    def __init__(self, threshold: float, tolerance: float):
        if not (0.1 <= threshold <= 1 and 0 < tolerance < 1):
            raise ValueError(
                "the threshold must be from 0.1 to 1, the tolerance between 0 and 1"
            )
        self.threshold = threshold
        lengths = range(1, _MAX_BAND_VALUES + 1)
        self.band_values = max(
            (n for n in lengths if threshold**n >= _BAND_AGREEMENT), default=1
        )
        band_miss_prob = max(1 - threshold**self.band_values, tolerance)
        self.bands = math.ceil(math.log(tolerance) / math.log(band_miss_prob))
        self.values = (
            math.ceil(self.bands * self.band_values / _VALUES_PER_PRUNING_STEP)
            * _VALUES_PER_PRUNING_STEP
        )
        self.least_matches = {
            n: next(
                (
                    m
                    for m in range(n)
                    if posterior_tail_probability(threshold, m, n) >= tolerance
                ),
                n,
            )
            for n in range(
                _VALUES_PER_PRUNING_STEP, self.values + 1, _VALUES_PER_PRUNING_STEP
            )
        }

    def signatures(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return one row of MinHash values per set, with all zeros for an empty set."""
        is_nonempty = np.diff(bounds) > 0
        starts = bounds[:-1][is_nonempty]
        odd_hashes = shingles.astype(np.uint32) | 1
        multipliers = (
            mix64(np.arange(1, self.values + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        min_hashes = np.array(
            [np.minimum.reduceat(odd_hashes * m, starts) for m in multipliers]
        )
        signatures = np.zeros((len(is_nonempty), self.values), SIGNATURE_DTYPE)
        signatures[is_nonempty] = min_hashes.T >> 1
        return signatures

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's LSH bucket keys, with one row per band."""
        banded = signatures[:, : self.bands * self.band_values]
        weights = mix64(np.arange(1, self.band_values + 1, dtype=np.uint64)) | 1
        return (banded.reshape(-1, self.bands, self.band_values) @ weights).T.copy()

    def prune(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the `pairs` (two rows of signature indices) that may still reach the threshold.

        Values are compared incrementally, so most dissimilar pairs are pruned in the first step.
        """
        matches = np.zeros(pairs.shape[1], np.int64)
        for n_compared, min_matches in self.least_matches.items():
            a, b = signatures[:, n_compared - _VALUES_PER_PRUNING_STEP : n_compared][
                pairs
            ]
            matches += np.count_nonzero(a == b, axis=1)
            pairs = pairs[:, matches >= min_matches]
            matches = matches[matches >= min_matches]
        return pairs
