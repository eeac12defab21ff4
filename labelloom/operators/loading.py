"""Load sampled images as network input via the image index, without shuffling file contents or pixels.

A *request* is a row with the columns of an index entry and a `view_seed`, which seeds a random augmentation or is null
for the unaugmented image. Requests are narrow rows, so they are repartitioned instead of the image data.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelloom.functions.targets import multi_label_target
from labelloom.functions.text import build_image_path
from labelloom.functions.weights import inverse_frequency_weight
from labelloom.numerics.views import (
    FIRST_RANDOM_PASS,
    INPUT_SIZE,
    Renderer,
    View,
    view_of_pass,
)
from labelloom.operators.pictures import (
    AUGMENTATION_SCHEMA,
    TYPICAL_FEATURE_COUNT,
    RowView,
    iter_row_dicts,
    map_views,
    pop_pixels,
    tile_means,
    view_seed,
)
from labelloom.operators.sampling import SAMPLES_PER_EPOCH, choose_weight_column
from labelloom.operators.steady_sampling import sample_weighted_consistent
from labelloom.operators.validation import MULTI_LABEL_BATCH
from labelloom.sizing import compute_num_tasks
from labelloom.sources.model_store import Backbone
from labelloom.sources.picture_decoder import decode_pictures
from labelloom.sources.picture_index import (
    FETCHES_PER_TASK,
    ROW_LOCATION_COLUMNS,
    fetch_content,
    repartition_by_location,
    is_new_picture,
)
from labelloom.sources.tables import ddl_to_arrow_schema


@dataclass(frozen=True)
class LoaderConfig:
    """Data loader settings: samples per epoch (`draws`), batch size and input side length in pixels."""

    draws: int = SAMPLES_PER_EPOCH
    batch_size: int = MULTI_LABEL_BATCH
    input_size: int = INPUT_SIZE

    def __post_init__(self):
        if self.draws < 0 or min(self.batch_size, self.input_size) < 1:
            raise ValueError(f"{self} describes no epoch")

    @property
    def batched_draws(self) -> int:
        """Number of samples left after dropping an incomplete last batch."""
        return self.draws - self.draws % self.batch_size


class TrainingBatch(NamedTuple):
    """One training step's input in sample order: N x 3 x size x size `pixels`, N x classes 0/1 `targets`, N `counts`."""

    epoch: int
    batch_no: int
    image_ids: list[str]
    pixels: np.ndarray
    targets: np.ndarray
    counts: np.ndarray


def join_image_index(
    images_df: DataFrame, index_df: DataFrame, image_dir: str
) -> DataFrame:
    """Left join the image index on each image's path in `image_dir`, setting `fault` to 'missing' if unmatched."""
    joined_df = images_df.withColumn("file_path", build_image_path(image_dir)).join(
        index_df, "file_path", "left"
    )
    return joined_df.withColumn(
        "fault", F.when(F.isnull("stored_in"), "missing").otherwise(F.col("fault"))
    )


def build_unaugmented_requests(indexed_df: DataFrame) -> DataFrame:
    """Build a request for the unaugmented view of each indexed image."""
    return indexed_df.withColumn("view_seed", F.lit(None).cast("bigint"))


def sample_batches(
    indexed_df: DataFrame, epochs: Iterable[int], loading: LoaderConfig, seed: int
) -> DataFrame:
    """Resample materialized, indexed images by rarity into requests, each with a `batch_no` and multi-label target.

    Samples are independent, so `draw_no` order is already random. Each sample has its own augmentation. When images are
    added or removed, the rest keep their samples and augmentations, except those pushed past the end of the epoch.
    """

    def sample_epoch(epoch: int) -> DataFrame:
        weight_col = choose_weight_column(epoch, seed)
        sampled_df = sample_weighted_consistent(
            indexed_df,
            inverse_frequency_weight(weight_col),
            loading.batched_draws,
            f"{seed}:{epoch}",
        )
        return sampled_df.withColumns(
            {"epoch": F.lit(epoch), "weight_column": F.lit(weight_col)}
        )

    return reduce(DataFrame.unionByName, map(sample_epoch, epochs)).select(
        "epoch",
        "draw_no",
        F.expr(f"int(draw_no div {loading.batch_size:d}) as batch_no"),
        "image_id",
        "weight_column",
        *multi_label_target(),
        *ROW_LOCATION_COLUMNS,
        "digest",
        view_seed(seed, "epoch", "image_id", "turn"),
    )


def with_network_input(
    requests_df: DataFrame, size: int = INPUT_SIZE, tiles: int | None = None
) -> DataFrame:
    """Add augmentation columns and `pixels` to materialized requests, matching `pictures.build_network_input`."""
    transform_factory = tile_means(size, tiles)
    values = 3 * (tiles or size) ** 2
    return _render_requests(
        requests_df,
        f"{AUGMENTATION_SCHEMA}, pixels array<float>",
        size,
        transform_factory,
        values,
    )


def with_body_features(
    requests_df: DataFrame,
    backbone_factory: Callable[[], Backbone],
    size: int = INPUT_SIZE,
) -> DataFrame:
    """Add pooled backbone `features` to materialized requests."""
    return _render_requests(
        requests_df,
        "features array<float>",
        size,
        backbone_factory,
        TYPICAL_FEATURE_COUNT,
    )


def map_batches(
    draws: DataFrame,
    classes: int,
    function: Callable[[TrainingBatch], Iterable[dict]],
    schema: str,
    size: int = INPUT_SIZE,
) -> DataFrame:
    """Apply `function` to each full batch of the materialized `sample_batches` output, returning rows of `schema`.

    A batch of 96 images takes 75 MB, so `function` runs in the same task that fetched and rendered it.
    """
    num_tasks = compute_num_tasks(draws.sparkSession, draws.count(), FETCHES_PER_TASK)
    arrow_schema = ddl_to_arrow_schema(schema)
    partitioned_df = draws.repartitionByRange(
        num_tasks, "epoch", "batch_no"
    ).sortWithinPartitions("epoch", "batch_no", *ROW_LOCATION_COLUMNS)

    def process_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        render = Renderer(size)
        requested_views = _iter_requested_views(iter_row_dicts(record_batches))
        for batch_key, views in groupby(
            requested_views,
            lambda row_view: (row_view[0]["epoch"], row_view[0]["batch_no"]),
        ):
            rendered = {
                row["draw_no"]: (row, render(pixels, view))
                for row, pixels, view in views
            }
            rows, inputs = zip(*(rendered.pop(draw_no) for draw_no in sorted(rendered)))
            inputs = np.stack(inputs)
            targets = np.zeros((len(rows), classes), np.float32)
            for target, row in zip(targets, rows):
                target[row["target_idx"]] = 1
            batch = TrainingBatch(
                *batch_key,
                [row["image_id"] for row in rows],
                inputs,
                targets,
                targets.sum(axis=1),
            )
            yield pa.RecordBatch.from_pylist(list(function(batch)), arrow_schema)

    return _decode_once_per_run(partitioned_df).mapInArrow(process_partition, schema)


def _render_requests(
    requests_df: DataFrame,
    extra_fields: str,
    size: int,
    transform_factory: Callable[[], Backbone],
    values: int,
) -> DataFrame:
    decoded_df = _decode_once_per_run(repartition_by_location(requests_df, "view_seed"))
    schema = ", ".join(
        [*(f"`{name}` {dtype}" for name, dtype in requests_df.dtypes), extra_fields]
    )
    return map_views(
        decoded_df, _iter_requested_views, schema, size, transform_factory, values
    )


def _decode_once_per_run(sorted_df: DataFrame) -> DataFrame:
    """Fetch and decode an image only for the first of its consecutive requests, which is flagged by `opens`.

    This runs entirely in the JVM, so a task that goes on to render the images needs only one Python worker.
    """
    flagged_df = sorted_df.withColumn("opens", is_new_picture(sorted_df.sparkSession))
    fetched_df = flagged_df.withColumn(
        "content", F.when(F.col("opens"), fetch_content(sorted_df.sparkSession))
    )
    checked_df = fetched_df.withColumn(
        "as_indexed", F.expr("unhex(sha2(content, 256)) <=> digest")
    )
    return decode_pictures(checked_df).select(
        *flagged_df.columns, "as_indexed", "rgb_width", "rgb"
    )


def _iter_requested_views(rows: Iterator[dict]) -> Iterator[RowView]:
    pixels = None
    for row in rows:
        if row["opens"] and (
            (pixels := pop_pixels(row)) is None or not row["as_indexed"]
        ):
            raise ValueError(
                f"row {row['stored_row']} of {row['stored_in']} is not the sound picture that was indexed"
            )
        view = (
            View()
            if row["view_seed"] is None
            else view_of_pass(FIRST_RANDOM_PASS, row["view_seed"])
        )
        yield row | view.augmentation(), pixels, view
