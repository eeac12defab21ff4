"""Stream deduplication."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

MAX_CACHED_KEYS = 1 << 14


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on `keys`, keeping the first row to arrive."""
    return drop_recent_duplicates(stream, keys).dropDuplicates(list(keys))


def drop_recent_duplicates(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows whose `keys` the same task has seen recently, using a cache that spans Arrow batches.

    Spark shuffles every row of a stream before deduplicating, so without this map-side step all duplicates of a row
    would go to one task.
    """
    keys = list(keys)

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            if len(seen) > MAX_CACHED_KEYS:
                seen.clear()
            is_new = []
            for key in zip(*(batch[name].to_pylist() for name in keys)):
                is_new.append(key not in seen)
                seen.add(key)
            yield batch.filter(pa.array(is_new, pa.bool_()))

    return stream.mapInArrow(deduplicate_partition, stream.schema)
