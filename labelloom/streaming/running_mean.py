"""The mean of an image's scores over augmentation passes that arrive one by one.

An image's state is one vector of sums and the numbers of the passes seen, however many passes and copies arrive. The
sums are whole numbers of a tiny unit, so that they come out the same in any order of arrival.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from labelloom.numerics.head import to_scores
from labelloom.sizing import broadcast_if_small
from labelloom.streaming.copies import drop_recent_duplicates

# Leaves room for eight million passes of one image in a 64-bit sum.
FIXED_POINT_SCALE = 1 << 40
STATE_SCHEMA = "passes binary, sums binary"

# A worker holds two pandas frames for every image until its result rows fill a batch, so batches have to be short.
IMAGES_PER_BATCH = 256


def quantize_score(score: float) -> float:
    """A score as the sums see it. A threshold must be taken so, or scores that equal it could come out above it."""
    return round(score * FIXED_POINT_SCALE) / FIXED_POINT_SCALE


def running_mean_scores(
    outputs: DataFrame, activation: str, images: DataFrame
) -> DataFrame:
    """From a stream of one model's usable outputs: the `passes` and mean `scores` of the `images` that a batch changes.

    A pass that was seen before changes nothing and gives no row. State never expires, as no row is too late.
    Start the stream with `batches_of_at_most` `IMAGES_AT_ONCE` rows.
    """

    def update(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        seen, sums = (
            (np.frombuffer(part, "<i8") for part in state.get)
            if state.exists
            else (np.zeros(0, "<i8"), 0)
        )
        known = len(seen)
        for chunk in chunks:
            passes, rows = np.unique(chunk["tta_pass"].to_numpy(), return_index=True)
            if len(rows := rows[~np.isin(passes, seen)]):
                scores = to_scores(
                    np.stack(chunk["logits"].to_numpy()[rows]).astype(np.float64),
                    activation,
                )
                seen = np.union1d(seen, passes)
                sums = sums + np.rint(scores * FIXED_POINT_SCALE).astype("<i8").sum(0)
        if len(seen) > known:
            state.update((seen.tobytes(), sums.tobytes()))
            means = sums / (len(seen) * FIXED_POINT_SCALE)
            yield pd.DataFrame(
                {"image_id": key[:1], "passes": [len(seen)], "scores": [means]}
            )
        else:
            # Without a row to fill the batch, the states of unchanged images would pile up until the task ends.
            yield pd.DataFrame(
                {"image_id": key[:1], "passes": [0], "scores": [np.zeros(0)]}
            )

    distinct = drop_recent_duplicates(
        outputs.select("image_id", "tta_pass", "logits"), ["image_id", "tta_pass"]
    )
    by_image = distinct.join(
        broadcast_if_small(images), "image_id", "left_semi"
    ).groupBy("image_id")
    result = "image_id string, passes int, scores array<double>"
    updated = by_image.applyInPandasWithState(
        update, result, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )
    return updated.where("passes > 0")
