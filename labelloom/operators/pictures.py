"""Image file processing. Images are decoded in the task that reads them, so pixel data is never shuffled."""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelloom.functions.arrays import array_literal
from labelloom.functions.seeded import random_bits, shuffle_key
from labelloom.functions.text import IMAGE_EXTENSION, build_image_path
from labelloom.numerics.views import (
    INPUT_SIZE,
    Renderer,
    View,
    tiles_across,
    view_of_pass,
)
from labelloom.session import materialise
from labelloom.sources.model_store import Backbone
from labelloom.sources.picture_decoder import decode_pictures
from labelloom.sources.tables import ddl_to_arrow_schema
from labelloom.sources.view_renderer import render_views

CHANNELS = ("R", "G", "B")

# Approximate number of numeric values in each output batch.
VALUES_PER_BATCH = 1 << 22
MAX_ROWS_PER_BATCH = 4096
TYPICAL_FEATURE_COUNT = 2048

# Approximate number of input bytes converted to Python objects at a time.
CONVERSION_CHUNK_BYTES = 1 << 18

# Inference batch size, in views.
VIEWS_PER_BATCH = 4

# Schema of the fields returned by `View.augmentation`.
AUGMENTATION_SCHEMA = (
    "crop array<int>, mirrored boolean, jitter array<double>, jitter_order array<int>"
)

# (output row, image pixels or None if decoding failed, view to render)
RowView = tuple[dict, np.ndarray | None, View]

# Maximum number of sampled paths to collect and push down to a single scan.
MAX_PATHS_PER_SCAN = 20_000


def filter_jpeg_files(image_files: DataFrame, folder: str | None = None) -> DataFrame:
    """Return `file_path` and `content` for files with the image extension, optionally restricted to `folder`."""
    jpeg_files = image_files.select("file_path", "content").filter(
        F.col("file_path").endswith(IMAGE_EXTENSION)
    )
    return (
        jpeg_files
        if folder is None
        else jpeg_files.filter(F.col("file_path").startswith(f"{folder}/"))
    )


def with_file_presence(
    images: DataFrame, image_files: DataFrame, folder: str
) -> DataFrame:
    """Add each image's expected `file_path` in `folder` and a `has_file` flag, without reading file content."""
    existing_files = filter_jpeg_files(image_files, folder).selectExpr(
        "file_path", "true as has_file"
    )
    images_with_paths = images.withColumn("file_path", build_image_path(folder))
    return images_with_paths.join(existing_files, "file_path", "left").fillna(
        {"has_file": False}
    )


def compute_image_stats(files: DataFrame) -> DataFrame:
    """Return each image's size and per-channel mean and mean square (0..255 scale), or `fault`. Supports streaming."""
    return decode_pictures(files.select("file_path", "content"), max_side=0).drop(
        "rgb_width", "rgb"
    )


def unusable_pictures(images: DataFrame, decoded: DataFrame, folder: str) -> DataFrame:
    """Return the `images` that are missing from `decoded` or failed to decode, with the `reason`."""
    decode_status = decoded.selectExpr("image_id", "fault", "true as found")
    reason = (
        F.when(F.isnull("found"), "missing").otherwise(F.col("fault")).alias("reason")
    )
    joined = images.join(decode_status, "image_id", "left")
    return joined.select(
        "image_id", build_image_path(folder).alias("file_path"), reason
    ).filter("reason is not null")


def aggregate_pixel_stats(image_stats: DataFrame) -> DataFrame:
    """Return one row with the `pictures`, `unreadable` and `unsupported` counts and the mean moments scaled to 0..1."""

    def channel_avg_expr(column: str, scale: int) -> str:
        return f"array({', '.join(f'avg({column}[{i}]) / {scale}' for i in range(len(CHANNELS)))}) as {column}"

    return image_stats.selectExpr(
        "count_if(fault is null) as pictures",
        "count_if(fault = 'unreadable') as unreadable",
        "count_if(fault = 'unsupported') as unsupported",
        channel_avg_expr("means", 255),
        channel_avg_expr("squares", 255**2),
    )


def _explode_channels(df: DataFrame) -> DataFrame:
    return df.select(
        "*", F.posexplode(array_literal(CHANNELS, "string")).alias("i", "channel")
    )


def statistics_by_channel(totals: DataFrame) -> DataFrame:
    """Compute per-channel mean and standard deviation from `aggregate_pixel_stats`; empty if no image was decoded."""
    return _explode_channels(totals.filter("pictures > 0")).selectExpr(
        "channel",
        "pictures",
        "means[i] as pixel_mean",
        "sqrt(abs(squares[i] - means[i] * means[i])) as pixel_std",
    )


def read_selected_files(
    image_files: DataFrame, selected_files: Sequence[tuple[str, str]]
) -> DataFrame:
    """Read the rows for the given (file_path, Parquet file name) pairs. Both filters are pushed down to the scan."""
    paths, parquet_files = ({row[index] for row in selected_files} for index in (0, 1))
    return image_files.filter(
        F.col("_metadata.file_name").isin(*parquet_files)
        & F.col("file_path").isin(*paths)
    )


def compute_sample_stats(
    image_files: DataFrame, folder: str, sample_size: int, seed: int
) -> DataFrame:
    """Run `compute_image_stats` on a uniform sample of `sample_size` readable images in a stored table (all if fewer).

    Paths are selected in seeded random order without reading content. More are fetched if too many are unreadable.
    """
    sort_key = shuffle_key(f"picture:{seed}", "file_path")
    stats = compute_image_stats(image_files.limit(0))
    candidates = (
        filter_jpeg_files(image_files, folder)
        .select("file_path", "_metadata.file_name")
        .orderBy(sort_key)
    )
    offset = num_readable = 0
    while num_readable < sample_size:
        batch_size = min(
            max(sample_size + sample_size // 10 + 10, 3 * offset), MAX_PATHS_PER_SCAN
        )
        batch = candidates.offset(offset).limit(batch_size).collect()
        batch_stats = materialise(
            compute_image_stats(read_selected_files(image_files, batch)).filter(
                "fault is null"
            )
        )
        stats = stats.union(batch_stats)
        offset = offset + batch_size
        num_readable = num_readable + batch_stats.count()
        if len(batch) < batch_size:
            break
    return stats.orderBy(sort_key).limit(sample_size)


def view_seed(seed: int, *keys: str) -> Column:
    """Derive a per-row `view_seed` for random augmentations from `seed` and the `keys` columns."""
    return random_bits(f"view:{seed}", 62, *keys).alias("view_seed")


def iter_row_dicts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting in small chunks to avoid holding a second copy of a batch in memory."""
    for batch in batches:
        rows_per_chunk = max(
            1, batch.num_rows * CONVERSION_CHUNK_BYTES // max(batch.nbytes, 1)
        )
        for start in range(0, batch.num_rows, rows_per_chunk):
            yield from batch.slice(start, rows_per_chunk).to_pylist()


def pop_pixels(row: dict) -> np.ndarray | None:
    """Remove the `rgb` bytes from a decoded row and return them as a height x width x 3 array."""
    rgb = row.pop("rgb")
    return rgb and np.frombuffer(rgb, np.uint8).reshape(-1, row["rgb_width"], 3)


def map_views(
    decoded: DataFrame,
    generate_views: Callable[[Iterator[dict]], Iterator[RowView]],
    schema: str,
    size: int,
    load_transform: Callable[[], Backbone],
    values_per_view: int,
) -> DataFrame:
    """Render the views from `generate_views` and apply a transform that is loaded once per task.

    The last column of `schema` holds the result (about `values_per_view` values), or null if the row has no pixels.
    """
    arrow_schema = ddl_to_arrow_schema(schema)
    batch_size = min(MAX_ROWS_PER_BATCH, VALUES_PER_BATCH // values_per_view) or 1

    def transform_views(views: Iterator[RowView]) -> Iterator[dict]:
        render = Renderer(size)
        transform = load_transform()
        inputs = np.empty((VIEWS_PER_BATCH, 3, size, size), np.float32)
        while view_batch := list(islice(views, VIEWS_PER_BATCH)):
            if valid_views := [
                (row, pixels, view)
                for row, pixels, view in view_batch
                if pixels is not None
            ]:
                for (_, pixels, view), buffer in zip(valid_views, inputs):
                    render(pixels, view, buffer)
                for (row, _, _), result in zip(
                    valid_views, transform(inputs[: len(valid_views)])
                ):
                    row[arrow_schema.names[-1]] = result.flatten()
            yield from (row for row, _, _ in view_batch)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        output_rows = transform_views(generate_views(iter_row_dicts(batches)))
        while rows := list(islice(output_rows, batch_size)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return decoded.mapInArrow(process_partition, schema)


def tile_means(size: int, tiles: int | None) -> Callable[[], Backbone]:
    """Return a transform factory that average-pools `size` x `size` input to `tiles` x `tiles` (a no-op if None)."""
    grid_size = tiles_across(size, tiles)
    pooling = np.eye(grid_size, dtype=np.float32).repeat(
        size // grid_size, axis=1
    ) * np.float32(grid_size / size)
    return lambda: lambda images: (
        images if grid_size == size else pooling @ images @ pooling.T
    )


def _with_views(files: DataFrame, passes: Sequence[int], seed: int) -> DataFrame:
    """Return `file_path`, `content` and a `views` array holding each `tta_pass` and its augmentation parameters."""
    schema = f"file_path string, content binary, views array<struct<tta_pass int, {AUGMENTATION_SCHEMA}>>"
    arrow_schema = ddl_to_arrow_schema(schema)

    def build_view(tta_pass: int, row_seed: int) -> dict:
        view = view_of_pass(tta_pass, row_seed + tta_pass)
        return {"tta_pass": tta_pass, "mirrored": view.mirrored, **view.augmentation()}

    def add_views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            views = [
                [build_view(tta_pass, row_seed) for tta_pass in passes]
                for row_seed in batch["view_seed"].to_pylist()
            ]
            yield pa.record_batch(
                [*batch.columns[:-1], pa.array(views, arrow_schema.types[-1])],
                arrow_schema.names,
            )

    return files.select(
        "file_path", "content", view_seed(seed, "file_path")
    ).mapInArrow(add_views, schema)


def build_network_input(
    files: DataFrame,
    passes: Sequence[int],
    seed: int,
    size: int = INPUT_SIZE,
    tiles: int | None = None,
) -> DataFrame:
    """Return view parameters and normalised `pixels` (flat, channel-first 3 x `size` x `size`) per file and `tta_pass`.

    Pass 0 is unaugmented, pass 1 is mirrored, and later passes are seeded augmentations. If `tiles` is set, pixels are
    average-pooled to 3 x `tiles` x `tiles` within the task. `pixels` is null for files with a `fault`.
    """
    decoded = decode_pictures(_with_views(files, passes, seed))
    rendered = render_views(
        decoded.select("file_path", "fault", F.inline("views"), "rgb_width", "rgb"),
        size,
        tiles,
    )
    return rendered.withColumn(
        "mirrored", F.when(F.isnotnull("crop"), F.col("mirrored"))
    )


def extract_features(
    files: DataFrame,
    load_backbone: Callable[[], Backbone],
    passes: Sequence[int],
    seed: int,
    size: int = INPUT_SIZE,
) -> DataFrame:
    """Return view parameters and pooled backbone `features`, or the decoding `fault`, per file and `tta_pass`."""

    def generate_views(rows: Iterator[dict]) -> Iterator[RowView]:
        for row in rows:
            pixels = pop_pixels(row)
            for tta_pass in passes:
                view = view_of_pass(tta_pass, row["view_seed"] + tta_pass)
                yield {**row, "tta_pass": tta_pass, **view.augmentation()}, pixels, view

    decoded = decode_pictures(files).select(
        "file_path", "fault", "rgb_width", "rgb", view_seed(seed, "file_path")
    )
    schema = f"file_path string, fault string, tta_pass int, {AUGMENTATION_SCHEMA}, features array<float>"
    return map_views(
        decoded, generate_views, schema, size, load_backbone, TYPICAL_FEATURE_COUNT
    )


def explode_pixels_by_channel(rendered: DataFrame, output_col: str) -> DataFrame:
    """Explode the `pixels` from `build_network_input` into one row per `channel`, with its values in `output_col`."""
    channels = _explode_channels(rendered.filter("pixels is not null"))
    values = F.expr(
        "slice(pixels, i * int(size(pixels) / 3) + 1, int(size(pixels) / 3))"
    ).cast("array<double>")
    return channels.withColumn(output_col, values).drop("i", "pixels")
