"""View rendering in the JVM that decoded the images, for when the network input is needed as a column.

`numerics.views.Renderer` produces the same views for networks that run in Python.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelloom.functions.arrays import array_literal
from labelloom.numerics.views import (
    CANVAS_SIZE,
    CHANNEL_MEANS,
    CHANNEL_STDS,
    LUMA,
    tiles_across,
)
from labelloom.sources.java_functions import register_java_udf


def render_views(df: DataFrame, size: int, tiles: int | None = None) -> DataFrame:
    """Replace `rgb` and `rgb_width` with a view's normalised 3 x `size` x `size` `pixels`, flattened channel-first.

    The view is defined by `mirrored` and the optional `crop`, `jitter` and `jitter_order` (null to skip). If `tiles`
    is set, the result is average-pooled to 3 x `tiles` x `tiles`. `pixels` is null where `rgb` is null.
    """
    dimensions = {
        "size": size,
        "tiles": tiles_across(size, tiles),
        "canvas": CANVAS_SIZE,
    }
    channel_params = {
        "luma": LUMA.tolist(),
        "means": CHANNEL_MEANS,
        "deviations": CHANNEL_STDS,
    }
    settings = F.struct(
        *(F.lit(value).cast("int").alias(name) for name, value in dimensions.items()),
        *(
            array_literal(values, "double").alias(name)
            for name, values in channel_params.items()
        ),
    )
    render_udf = register_java_udf(df.sparkSession, "ViewRenderer", "array<float>")
    pixels = render_udf(
        "rgb",
        "rgb_width",
        F.struct("crop", "mirrored", "jitter", "jitter_order"),
        settings,
    )
    # Use explode to block predicate pushdown, which would re-evaluate the UDF for every filter on `pixels`.
    return df.withColumn("pixels", F.explode(F.array(pixels))).drop("rgb", "rgb_width")
