"""Distances between 64-bit perceptual image hashes, which are robust to image edits.

`decoding.decode_image` computes the three hashes: average, difference and cosine transform (DCT).
See Zauner, "Implementation and Benchmarking of Perceptual Image Hash Functions" (2010).
"""

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, col

HASHES = ["ahash", "dhash", "phash"]
HASH_BITS = 64


def hamming_distance(name: str) -> Column:
    """Return the Hamming distance between the hash columns `<name>_a` and `<name>_b`."""
    return bit_count(col(f"{name}_a").bitwiseXOR(col(f"{name}_b")))


def hash_distance() -> Column:
    """Return the Hamming distance between images `_a` and `_b`, summed over all three hashes."""
    first, *rest = (hamming_distance(name) for name in HASHES)
    return sum(rest, first)
