"""Decode image files with the JVM's native readers, which are available on every executor.

Spark's `image` data source uses the same readers, but cannot decode a column and loads each whole image into memory.
`PictureDecoder.java` wraps them in a UDF that decodes large images row by row or strip by strip.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelloom.sources.java_functions import register_java_udf

DECODED_SCHEMA = "fault string, width int, height int, means array<double>, squares array<double>, rgb_width int, rgb binary"
STRIP_PIXELS = 1 << 25
MAX_RGB_SIDE = 4096


def decode_pictures(
    df: DataFrame, max_side: int = MAX_RGB_SIDE, strip_pixels: int = STRIP_PIXELS
) -> DataFrame:
    """Replace `content` with the image's dimensions, per-channel means and mean squares, and row-major `rgb` bytes.

    Images of any size are decoded, at most `strip_pixels` at a time, and the means cover every pixel. Greyscale and
    CMYK are converted to RGB. `rgb` has `rgb_width` pixels per row, and any side longer than `max_side` is downsampled
    to that length by averaging. Set `max_side` to 0 to omit the pixel data.

    On failure, `fault` is set and the other decoded columns are null: 'unreadable' for invalid or truncated images, and
    'unsupported' for rare JPEG variants the JVM cannot read (arithmetic, lossless, 12-bit). Also works on streaming
    DataFrames.
    """
    decode_udf = register_java_udf(df.sparkSession, "PictureDecoder", DECODED_SCHEMA)
    decoded = decode_udf("content", F.lit(max_side), F.lit(strip_pixels))
    return df.drop("fault").select("*", F.inline(F.array(decoded))).drop("content")
