"""Synthetic test images and a minimal PNG encoder and decoder."""

import struct
import zlib
from collections import defaultdict
from itertools import cycle

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
PNG_COLOUR_TYPES = {1: 0, 2: 4, 3: 2, 4: 6}


def generate_image(seed: int, height: int = 24, width: int = 32) -> np.ndarray:
    """Generate a smooth greyscale pattern that looks the same at any resolution."""
    rng = np.random.default_rng(seed)
    y, x = np.meshgrid(
        *((np.arange(n) + 0.5) / n for n in (height, width)), indexing="ij"
    )
    waves = sum(
        np.cos(u * x + v * y + phase) for u, v, phase in rng.uniform(-18, 18, (12, 3))
    )
    return np.clip(120 + 18 * waves, 0, 235).astype(np.uint8)


def fade(start_seed: int, end_seed: int, steps: int) -> list[np.ndarray]:
    """Cross-fade two images so that adjacent frames are similar but the endpoints are not."""
    alphas = np.linspace(0, 1, steps)
    return [
        ((1 - a) * generate_image(start_seed) + a * generate_image(end_seed)).astype(
            np.uint8
        )
        for a in alphas
    ]


def chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def png(pixels: np.ndarray, filters=(0,), palette: np.ndarray | None = None) -> bytes:
    """Encode pixels as a PNG with two IDAT chunks, cycling through the scanline `filters`."""
    samples = np.atleast_3d(pixels).astype(int)
    height, width, channels = samples.shape
    padded = np.pad(samples, ((1, 0), (1, 0), (0, 0)))
    neighbours = np.stack([padded[1:, :-1], padded[:-1, 1:], padded[:-1, :-1]])
    left, up, upper_left = neighbours
    paeth = np.choose(
        np.abs(neighbours - (left + up - upper_left)).argmin(axis=0), neighbours
    )
    predictions = [0 * left, left, up, (left + up) // 2, paeth]
    data = zlib.compress(
        b"".join(
            bytes([filter_type])
            + (samples[y] - predictions[filter_type][y]).astype(np.uint8).tobytes()
            for y, filter_type in zip(range(height), cycle(filters))
        )
    )
    colour_type = PNG_COLOUR_TYPES[channels] if palette is None else 3
    return b"".join(
        [
            PNG_SIGNATURE,
            chunk(
                b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0)
            ),
            (
                b""
                if palette is None
                else chunk(b"PLTE", palette.astype(np.uint8).tobytes())
            ),
            chunk(b"IDAT", data[:9]),
            chunk(b"IDAT", data[9:]),
            chunk(b"IEND", b""),
        ]
    )


def encode_grey_png(levels: np.ndarray, depth: int) -> bytes:
    """Encode a greyscale PNG with a bit depth of 1 or 16."""
    rows = np.packbits(levels, axis=1) if depth == 1 else levels.astype(">u2")
    header = struct.pack(">IIBBBBB", *levels.shape[::-1], depth, 0, 0, 0, 0)
    data = zlib.compress(b"".join(b"\0" + row.tobytes() for row in rows))
    return (
        PNG_SIGNATURE
        + chunk(b"IHDR", header)
        + chunk(b"IDAT", data)
        + chunk(b"IEND", b"")
    )


def convert_image(
    spark, content: bytes, image_format: str, progressive: bool = False
) -> bytes:
    """Re-encode an image in the given format with Java ImageIO, optionally interlaced."""
    imageio = spark._jvm.javax.imageio
    io = spark._jvm.java.io
    writer = imageio.ImageIO.getImageWritersByFormatName(image_format).next()
    write_params = writer.getDefaultWriteParam()
    output = io.ByteArrayOutputStream()
    if progressive:
        write_params.setProgressiveMode(imageio.ImageWriteParam.MODE_DEFAULT)
    writer.setOutput(stream := imageio.stream.MemoryCacheImageOutputStream(output))
    image = imageio.ImageIO.read(io.ByteArrayInputStream(content))
    writer.write(None, imageio.IIOImage(image, None, None), write_params)
    stream.close()
    return bytes(output.toByteArray())


def rgb_to_luma(rgb: np.ndarray) -> np.ndarray:
    return (rgb[..., :3].astype(int) @ [299, 587, 114] + 500) // 1000


def decode_png_to_grey(content: bytes | None) -> np.ndarray | None:
    """Decode a non-interlaced 8-bit PNG to greyscale; return None if it is not a complete PNG."""
    if not (
        content
        and content.startswith(PNG_SIGNATURE)
        and content.endswith(chunk(b"IEND", b""))
    ):
        return None
    chunks, start = defaultdict(bytes), 8
    while start < len(content):
        end = start + 8 + int.from_bytes(content[start : start + 4])
        chunks[content[start + 4 : start + 8]] += content[start + 8 : end]
        start = end + 4
    width, height, _, colour_type = struct.unpack(">IIBB", chunks[b"IHDR"][:10])
    channels = {type_code: count for count, type_code in PNG_COLOUR_TYPES.items()}.get(
        colour_type, 1
    )
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, -1
    )

    rows = [[0] * (width + 1) * channels]
    for filter_type, *deltas in scanlines.tolist():
        row = [0] * channels
        for delta, upper_left, up in zip(deltas, rows[-1], rows[-1][channels:]):
            left = row[-channels]
            paeth = min(
                left,
                up,
                upper_left,
                key=lambda value: abs(left + up - upper_left - value),
            )
            row.append(
                (delta + [0, left, up, (left + up) // 2, paeth][filter_type]) % 256
            )
        rows.append(row)
    samples = np.reshape(rows, (height + 1, width + 1, channels))[1:, 1:]
    if colour_type == 3:
        return rgb_to_luma(np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3))[
            samples[..., 0]
        ]
    return rgb_to_luma(samples) if channels >= 3 else samples[..., 0]
