"""An append-only Parquet table for results that are too expensive to recompute."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from labelloom.sources.storage import MARK_SUCCESS, Folder


class AppendOnlyTable:
    """A table with one subfolder per append. Only committed appends are read, so an interrupted write adds no rows."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)

    def is_empty(self) -> bool:
        """Return True if no append has been committed yet."""
        return not self._additions()

    def append(self, df: DataFrame) -> None:
        """Append `df`, keeping only the columns in the table's schema."""
        writer = df.select(self._schema.names).write.options(**MARK_SUCCESS)
        writer.parquet(f"{self._folder.path}/added-{uuid.uuid4().hex}")

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._spark.read.schema(self._schema).parquet(*self._additions())

    def _additions(self) -> list[str]:
        return [
            f"{self._folder.path}/{name}"
            for name in self._folder.finished_writes("added-*")
        ]
