"""Simple, unoptimized reference implementations for validating the library."""

from collections import defaultdict
from itertools import combinations

import numpy as np

from postlens.jobs.sql import load_sql
from tests.support.pictures import decode_png_to_grey
from tests.support.rows import read_rows
from tests.support.sql import run_sql


def hashes(grey: np.ndarray) -> tuple[int, int, int]:
    """Compute aHash, dHash and pHash, resizing by pixel repetition and block averaging."""

    def resize(height, width):
        resized_rows = (
            np.repeat(grey, height, axis=0).reshape(height, len(grey), -1).mean(axis=1)
        )
        return (
            np.repeat(resized_rows, width, axis=1)
            .reshape(height, width, -1)
            .mean(axis=2)
        )

    def pack_hash(deltas):
        bits = "".join("1" if value > 1e-6 else "0" for value in np.ravel(deltas))
        return int(bits, 2) - (2**64 if bits[0] == "1" else 0)

    dct_basis = [np.cos(np.pi * u * (2 * np.arange(32) + 1) / 64) for u in range(8)]
    ahash_pixels = resize(8, 8)
    dhash_pixels = resize(8, 9)
    phash_pixels = resize(32, 32)
    dct_coeffs = np.array(
        [
            (phash_pixels * np.outer(y_basis, x_basis)).sum()
            for y_basis in dct_basis
            for x_basis in dct_basis
        ]
    )
    return (
        pack_hash(ahash_pixels - ahash_pixels.mean()),
        pack_hash(dhash_pixels[:, 1:] - dhash_pixels[:, :-1]),
        pack_hash(dct_coeffs - np.median(dct_coeffs)),
    )


def distances(left_hashes: tuple, right_hashes: tuple) -> list[int]:
    return [((a ^ b) % 2**64).bit_count() for a, b in zip(left_hashes, right_hashes)]


def pairs(images: dict, max_distance: int = 40) -> list[tuple]:
    """Find similar pairs by brute force, as (greater name, smaller name, *Hamming distances, total)."""
    candidates = (
        (b, a, distances(images[a], images[b]))
        for a, b in combinations(sorted(images), 2)
    )
    return [
        (b, a, *dists, sum(dists))
        for b, a, dists in candidates
        if sum(dists) <= max_distance
    ]


def components(edges) -> list[set]:
    component_by_node = {}
    for a, b, *_ in edges:
        component_a = component_by_node.get(a, {a})
        component_b = component_by_node.get(b, {b})
        if component_a is not component_b:
            component_by_node.update(
                dict.fromkeys(merged := component_a | component_b, merged)
            )
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )


def hash_images_by_url(data_dir: str) -> dict[str, tuple]:
    """Return the perceptual hashes of every successful, decodable response, keyed by URL."""
    hashes_by_url = {}
    for response in read_rows(data_dir, "media_responses"):
        succeeded = response["status"] is not None and response["status"] < 400
        if succeeded and (grey := decode_png_to_grey(response["content"])) is not None:
            hashes_by_url[response["url"]] = hashes(grey)
    return hashes_by_url


def dataset_images(data_dir: str) -> dict[int, dict[str, tuple]]:
    """Return the perceptual hashes of stored images, keyed by dataset ID and file name."""
    hashes_by_url = hash_images_by_url(data_dir)
    hashes_by_dataset = defaultdict(dict)
    for row in run_sql(load_sql("fetch_media"), data_dir).to_pylist():
        if row["stored"] and row["url"] in hashes_by_url:
            hashes_by_dataset[row["dataset_id"]][row["file"]] = hashes_by_url[
                row["url"]
            ]
    return hashes_by_dataset


def dataset_clusters(data_dir: str) -> list[tuple[int, set]]:
    """Return (dataset_id, file names) for each cluster of similar images."""
    return [
        (dataset_id, cluster)
        for dataset_id, images in dataset_images(data_dir).items()
        for cluster in components(pairs(images))
    ]
