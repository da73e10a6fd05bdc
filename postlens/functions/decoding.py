"""Decode image bytes with the JVM's built-in image readers and compute perceptual hashes."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from postlens.jvm import JavaFunction
from postlens.scale.limits import STRIP_PIXELS

_IMAGE_CELLS_UDF = JavaFunction(
    files(__package__) / "ImageCells.java",
    "format STRING, width INT, height INT, error STRING, ahash BIGINT, dhash BIGINT, phash BIGINT",
)


def decode_image(images: DataFrame) -> Column:
    """Decode `content` into a struct of (format, width, height, error, ahash, dhash, phash).

    Supports JPEG, PNG, GIF and BMP of any size, detecting the format from the bytes alone. For an
    invalid or truncated image, `error` gives the reason and all other fields are null.
    """
    return _IMAGE_CELLS_UDF(
        images.sparkSession, "content", lit(STRIP_PIXELS.of(images))
    )
