"""Persistent cache of features from a frozen backbone, so each image view is computed only once."""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloom.numerics.views import INPUT_SIZE
from labelloom.operators.loading import with_body_features
from labelloom.session import materialise
from labelloom.sizing import broadcast_by_row_count
from labelloom.sources.growing_table import AppendOnlyTable
from labelloom.sources.model_store import SerializedBackbone
from labelloom.sources.picture_index import ROW_LOCATION_COLUMNS

log = logging.getLogger(__name__)

KEY_COLUMNS = ["digest", "view"]
UNAUGMENTED_VIEW = -1

# Write results after roughly this many views per core, to limit the work lost if a job is interrupted.
VIEWS_PER_CORE_AND_WRITE = 1 << 15

# Number of adjacent image table rows fetched in the same write batch.
NEIGHBOURS = 1024


class FeatureStore:
    """Feature cache keyed by backbone, input size, image content and view.

    Images are keyed by content digest rather than path, so a renamed or copied image is a cache hit and a replaced one
    is a miss. Each set of backbone weights has its own directory. `computed` counts the views this instance computed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        body: SerializedBackbone,
        size: int = INPUT_SIZE,
    ):
        table_path = f"{path}/{body.name}-{body.digest[:16]}-{size}px"
        self._table = AppendOnlyTable(
            spark, table_path, "digest binary, view bigint, features array<float>"
        )
        self._body, self._size = body, size
        self.computed = 0

    def with_features(self, requests_df: DataFrame) -> DataFrame:
        """Add `features` to materialized requests for valid images, computing and storing any cache misses first."""
        keyed_df = requests_df.withColumn(
            "view", F.coalesce("view_seed", F.lit(UNAUGMENTED_VIEW))
        )
        requested_keys_df = broadcast_by_row_count(
            keyed_df.select(KEY_COLUMNS), requests_df.count()
        )

        def read_cached() -> DataFrame:
            return self._table.read().join(requested_keys_df, KEY_COLUMNS, "left_semi")

        views_df = keyed_df.groupBy(*KEY_COLUMNS, "view_seed").agg(
            F.min(F.struct(*ROW_LOCATION_COLUMNS)).alias("place")
        )
        self._compute(
            materialise(
                views_df.join(read_cached(), KEY_COLUMNS, "left_anti").select(
                    *KEY_COLUMNS, "view_seed", "place.*"
                )
            )
        )
        # Deduplicate because two runs sharing the store may have computed the same view.
        return keyed_df.join(
            read_cached().dropDuplicates(KEY_COLUMNS), KEY_COLUMNS
        ).select(*requests_df.columns, "features")

    def _compute(self, missing_df: DataFrame) -> None:
        num_views = missing_df.count()
        num_cores = missing_df.sparkSession.sparkContext.defaultParallelism
        num_batches = math.ceil(num_views / (num_cores * VIEWS_PER_CORE_AND_WRITE))
        for batch_idx in range(num_batches):
            batch_df = missing_df.filter(
                f"pmod(xxhash64(stored_in, stored_row div {NEIGHBOURS}), {num_batches}) = {batch_idx}"
            )
            self._table.append(with_body_features(batch_df, self._body, self._size))
            log.info(
                "%s: stored part %d of %d of %d new views",
                self._body.name,
                batch_idx + 1,
                num_batches,
                num_views,
            )
        self.computed += num_views
