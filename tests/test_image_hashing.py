"""Image hashing tests using synthetic images, some deliberately truncated or corrupted."""

import struct
from itertools import product

import numpy as np
import pytest

from postlens.functions.perceptual import HASHES
from postlens.jobs.images import image_hashes, match_image_files
from postlens.operators.images import hash_contents, hash_responses, hash_stored_files
from postlens.scale.scratch import clear_scratch
from tests.support import naive
from tests.support.pictures import (
    PNG_SIGNATURE,
    chunk,
    convert_image,
    encode_grey_png,
    rgb_to_luma,
    generate_image,
    png,
)
from tests.support.rows import create_df, collect_sorted_rows

UNDECODED_RESULT = (None, None, None)


def generate_noise(*shape):
    return np.random.default_rng(shape).integers(0, 256, shape)


@pytest.fixture
def examine(spark):
    def hash_images(contents, columns=HASHES):
        images_df = create_df(
            spark, "number INT, content BINARY", list(enumerate(contents))
        )
        return [
            row[1:]
            for row in collect_sorted_rows(
                hash_contents(images_df, ["number"]), "number", *columns
            )
        ]

    return hash_images


def test_hashes_match_reference_across_sizes_and_colour_types(examine, plan):
    sizes = [1, 2, 7, 8, 9, 31, 32, 45]
    images = [generate_noise(*shape) for shape in product(sizes, sizes, [1, 2, 3, 4])]
    grey_images = [
        rgb_to_luma(pixels) if pixels.shape[2] >= 3 else pixels[..., 0]
        for pixels in images
    ]
    assert examine(png(pixels, range(5)) for pixels in images) == list(
        map(naive.hashes, grey_images)
    )


def test_decodes_palettes_bit_depths_and_interlacing(spark, examine, plan):
    palette = generate_noise(6, 3)
    indexes = generate_noise(29, 35) % 6
    grey = generate_image(1)
    indexed_png = png(indexes, range(5), palette)
    cases = {
        indexed_png: rgb_to_luma(palette[indexes]),
        convert_image(spark, indexed_png, "gif"): rgb_to_luma(palette[indexes]),
        convert_image(spark, indexed_png, "gif", progressive=True): rgb_to_luma(
            palette[indexes]
        ),
        convert_image(spark, png(palette[indexes]), "bmp"): rgb_to_luma(
            palette[indexes]
        ),
        convert_image(spark, png(grey), "png", progressive=True): grey,
        encode_grey_png(grey > 120, depth=1): 255 * (grey > 120),
        encode_grey_png(257 * grey.astype(int), depth=16): grey,
    }
    assert examine(cases) == list(map(naive.hashes, cases.values()))


@pytest.mark.parametrize("progressive", [False, True])
def test_jpeg_hashes_are_close_to_original(spark, examine, plan, progressive):
    rgb = np.dstack([generate_image(n, 48, 64) for n in (1, 2, 3)])
    for original in (png(rgb), png(rgb[..., 0])):
        png_hashes, jpeg_hashes = examine(
            [original, convert_image(spark, original, "jpeg", progressive)]
        )
        assert sum(naive.distances(png_hashes, jpeg_hashes)) <= 8


def test_hashes_image_over_100_megapixels(examine):
    small = generate_noise(8, 9) > 128
    large = small.repeat(1_300, axis=0).repeat(1_200, axis=1)
    assert examine([encode_grey_png(large, depth=1)]) == [naive.hashes(255 * small)]


def test_truncated_or_corrupted_files_are_undecodable(spark, examine):
    valid_png = png(generate_noise(4, 4))
    contents = [valid_png[:length] for length in range(len(valid_png))]
    contents += [
        valid_png[:n] + bytes([byte ^ 1]) + valid_png[n + 1 :]
        for n, byte in enumerate(valid_png)
    ]
    for fmt, progressive in [("jpeg", False), ("jpeg", True), ("gif", False)]:
        converted = convert_image(
            spark, png(generate_noise(20, 20, 3)), fmt, progressive
        )
        contents += [converted[:length] for length in range(0, len(converted) - 4, 3)]
    assert set(examine(contents)) == {UNDECODED_RESULT}


def test_oversized_header_and_non_image_content_are_undecodable(examine):
    header = chunk(b"IHDR", struct.pack(">IIBBBBB", 2**15, 2**15, 8, 0, 0, 0, 0))
    oversized_png = PNG_SIGNATURE + header + chunk(b"IEND", b"")
    assert examine(
        [oversized_png, None, b"\0\0\1\1\0", b"<html>"], ["decoded", "error"]
    ) == [
        (False, "cut-off image"),
        (False, "no bytes"),
        (False, "not an image"),
        (False, "not an image"),
    ]


def test_decoding_works_after_cloned_session_and_scratch_cleanup(spark, examine):
    expected = examine([png(generate_image(1))])
    # Every streaming query clones the session and cleans up the clone on termination.
    spark._jsparkSession.cloneSession().artifactManager().cleanUpResourcesForTesting()
    clear_scratch(spark)
    assert examine([png(generate_image(1))]) == expected


def test_known_hashes(examine):
    images = [np.zeros((5, 7)), np.full((5, 7), 200), np.tile(np.arange(72), (8, 1))]
    black, uniform, gradient = examine(map(png, images))
    assert (black, uniform, gradient[:2]) == (
        (0, 0, 0),
        (0, 0, -(2**63)),
        (0x0F0F0F0F0F0F0F0F, -1),
    )


def test_hash_distance_separates_edited_copies_from_unrelated_images(examine):
    images = [
        generate_image(1),
        generate_image(1) + 15,
        generate_image(1, 60, 45),
        generate_image(2),
    ]
    original, *candidates = examine(map(png, images))
    brightened, resized, unrelated = (
        sum(naive.distances(original, hashes)) for hashes in candidates
    )
    assert brightened == 0
    assert resized <= 40 < unrelated


def test_successful_responses_are_decoded_based_on_content(spark, awkward_dir):
    hashed_df = image_hashes(spark, awkward_dir)
    expected = [
        (url, *hashes)
        for url, hashes in sorted(naive.hash_images_by_url(awkward_dir).items())
    ]
    assert collect_sorted_rows(hashed_df.filter("decoded"), "url", *HASHES) == expected
    assert collect_sorted_rows(
        hashed_df.filter("url LIKE '%/grey'"), "width", "height"
    ) == [(7, 9)]
    assert collect_sorted_rows(hashed_df.filter("NOT decoded")) == [
        (f"http://p.example/{name}.png", False, *5 * [None])
        for name in ("cut", "empty", "null", "page")
    ]


def test_converted_image_files_match_source_png(spark, tmp_path):
    original = png(np.dstack(3 * [generate_image(1, 96, 128)]))
    contents = {
        f"a b+c.{fmt}": convert_image(spark, original, fmt)
        for fmt in ("gif", "jpg", "png")
    }
    (tmp_path / "dataset_id=3").mkdir()
    for name, content in {
        **contents,
        "other.png": png(generate_image(2)),
        "junk.png": b"junk",
    }.items():
        (tmp_path / "dataset_id=3" / name).write_bytes(content)
    actual = collect_sorted_rows(match_image_files(spark, str(tmp_path)))
    assert actual == [(3, name, "a b+c.gif", 3) for name in contents]


@pytest.mark.parametrize("operator", [hash_responses, hash_stored_files])
def test_image_is_decoded_once_and_never_passed_to_python(spark, capsys, operator):
    schema = "dataset_id BIGINT, file STRING, url STRING, status INT, content BINARY"
    images_df = create_df(spark, schema, [(1, "p", "p", 200, png(generate_image(1)))])
    hashed_df = operator(images_df).filter("decoded AND ahash IS NOT NULL")
    hashed_df.explain()
    plan = capsys.readouterr().out
    assert "InArrow" not in plan and "Python" not in plan
    assert plan.count("ImageCells(") == 1
    assert collect_sorted_rows(hashed_df, *HASHES) == [naive.hashes(generate_image(1))]
