"""Reading an input table as a stream, and upserting a streaming result into a table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from labelloom.sources.tables import get_table_schema
from labelloom.sources.upsert_table import VERSION_COLUMN, UpsertTable


def read_stream(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that land in `source_dir`, using the declared schema of an input table."""
    return (
        spark.readStream.schema(get_table_schema(table))
        .options(maxFilesPerTrigger=files_per_batch)
        .parquet(source_dir)
    )


def build_checkpointed_writer(
    df: DataFrame, checkpoint_dir: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Build a checkpointed stream writer that triggers every `trigger_interval`, or uses `availableNow` if None."""
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    return df.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    )


@dataclass
class LiveTable:
    """A table and the streaming queries that write to it. `view` transforms the stored rows on read."""

    table: UpsertTable
    queries: list[StreamingQuery]
    view: Callable[[DataFrame], DataFrame] = lambda df: df

    def read(self) -> DataFrame:
        """Return the rows as of the last completed micro-batch."""
        return self.view(self.table.read().drop(VERSION_COLUMN))

    def stop(self) -> None:
        """Stop the queries. Restarting them with the same directory resumes from their checkpoints."""
        for query in self.queries:
            query.stop()

    def wait(self) -> DataFrame:
        """Wait for all queries to terminate and return the rows. If one fails, stop the others and raise its error."""
        running = self.queries
        try:
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            self.stop()
        return self.read()


def start_streaming_upsert(
    df: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Upsert each micro-batch's changes to the streaming aggregate `df` into `<output_dir>/table`.

    The batch ID is used as the table version, so replaying a batch after a restart is idempotent.
    """
    table = UpsertTable(df.sparkSession, f"{output_dir}/table", df.schema.toDDL(), keys)
    query = (
        build_checkpointed_writer(df, f"{output_dir}/progress", trigger_interval)
        .outputMode("update")
        .foreachBatch(table.upsert)
        .start()
    )
    return LiveTable(table, [query])
