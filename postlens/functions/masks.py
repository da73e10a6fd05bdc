"""Locality-sensitive hashing (LSH) bit masks for bucketing near-duplicate images.

An image's signature is its three hashes concatenated into 192 bits. Two signatures share a bucket
for a mask if they match on all masked bits. More and longer masks shuffle more rows but yield fewer
false positives per bucket, so the optimal mask family depends on the number of images.
"""

import math
from functools import cache

import numpy as np

from postlens.functions.perceptual import HASH_BITS, HASHES

SIGNATURE_BITS = HASH_BITS * len(HASHES)

# Approximate cost of shuffling one row, measured in signature comparisons.
_COMPARISONS_PER_ROW = 40
_DIMENSIONS = range(1, 12)
_SAMPLED_BITS = range(10, 25, 2)


@cache
def covering_masks(max_distance: int, dimension: int) -> np.ndarray:
    """Build a covering LSH family with no false negatives within `max_distance`.

    For any `max_distance` differing bits, at least one mask excludes them all. The bits are split
    into partitions whose dimensions sum to `max_distance + 1`. Some partition then has fewer
    differing bits than its dimension, and a linear code of that dimension has a codeword that is
    zero on all of them. See Pagh, "Locality-sensitive Hashing without False Negatives" (SODA 2016).
    """
    num_parts = math.ceil((max_distance + 1) / dimension)
    # Adjacent hash bits are correlated, so permute the bits before partitioning them.
    permuted_bits = np.random.default_rng(0).permutation(SIGNATURE_BITS)
    families = []
    for part in range(num_parts):
        bits = permuted_bits[part::num_parts]
        codewords = _build_linear_code(
            len(range(part, max_distance + 1, num_parts)), len(bits)
        )
        family = np.zeros((len(codewords), SIGNATURE_BITS), bool)
        family[:, bits] = codewords
        families.append(family)
    return np.concatenate(families)


def _build_linear_code(dimension: int, length: int) -> np.ndarray:
    """Greedily build a binary linear code's non-zero codewords, avoiding low Hamming weights."""
    vectors = np.arange(1, 2**dimension)
    parity = (np.bitwise_count(vectors[:, None] & vectors) % 2).astype(np.float32)
    columns: list[int] = []
    for _ in range(length):
        weights = parity[:, columns].sum(axis=1)
        columns.append(int(np.argmax(0.5**weights @ parity)))
    return parity[:, columns] > 0


@cache
def sampled_masks(max_distance: int, bits: int, recall: float, seed: int) -> np.ndarray:
    """Sample enough masks with `bits` set bits to reach the target `recall` at `max_distance`.

    Recall is higher for closer matches. See Indyk and Motwani, "Approximate Nearest
    Neighbors" (STOC 1998).
    """
    hit_prob = math.comb(SIGNATURE_BITS - max_distance, bits) / math.comb(
        SIGNATURE_BITS, bits
    )
    num_masks = math.ceil(-math.log1p(-recall) / hit_prob)
    masks = np.tile(np.arange(SIGNATURE_BITS) < bits, (num_masks, 1))
    return np.random.default_rng([seed % 2**64, bits]).permuted(masks, axis=1)


def select_optimal_masks(
    num_images: int, max_distance: int, recall: float, seed: int
) -> np.ndarray:
    """Return the lowest-cost mask family for `num_images`, packed as one row of longs per mask.

    An exact search over a few thousand images uses a single empty mask, giving one bucket that is
    compared by brute force. With `recall` below 1, masks are sampled regardless of the image count.
    """
    if recall < 1 and max_distance <= SIGNATURE_BITS // 4:
        families = [
            sampled_masks(max_distance, bits, recall, seed) for bits in _SAMPLED_BITS
        ]
    else:
        families = [np.zeros((1, SIGNATURE_BITS), bool)]
        families += [
            covering_masks(max_distance, dimension) for dimension in _DIMENSIONS
        ]

    def cost_per_image(masks: np.ndarray) -> float:
        return _COMPARISONS_PER_ROW * len(masks) + num_images * np.sum(
            0.5 ** masks.sum(axis=1)
        )

    return (
        np.packbits(min(families, key=cost_per_image), axis=1)
        .view(">i8")
        .astype(np.int64)
    )
