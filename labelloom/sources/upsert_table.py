"""Upserts into plain Parquet."""

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from labelloom.sizing import get_shuffle_partitions
from labelloom.sources.storage import MARK_SUCCESS, Folder

VERSION_COLUMN = "table_version"
LAYOUT_FILE = "_layout.json"

# Number of versions between full snapshots, which bounds how many directories a reader has to open.
SNAPSHOT_INTERVAL = 16


class UpsertTable:
    """A merge-on-read table with one Parquet directory of changes per version. Reads return the latest row per key.

    An upsert's cost is proportional to its changes, and an interrupted or retried one only rewrites its own directory.
    A long-running job deletes the versions it wrote once two newer snapshots exist.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = f"{schema}, {VERSION_COLUMN} bigint"
        self._keys = list(keys)
        self._written: set[int] = set()

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return [
            int(name.removeprefix("version-"))
            for name in self._folder.finished_writes("version-*")
        ]

    def upsert(self, changes: DataFrame, version: int) -> None:
        """Commit `changes`, which must have at most one row per key, as `version`. Versions increment from 0."""
        df = changes.withColumn(VERSION_COLUMN, F.lit(version).cast("bigint"))
        if version and version % SNAPSHOT_INTERVAL == 0:
            df = self._latest(self.read(before=version).unionByName(df))
        self._write(df.write.mode("overwrite").options(**MARK_SUCCESS), version)
        self._written.add(version)
        while (oldest := min(self._written)) < (
            version // SNAPSHOT_INTERVAL - 1
        ) * SNAPSHOT_INTERVAL:
            self._folder.discard(self._path(oldest).rpartition("/")[2])
            self._written.remove(oldest)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row per key with its version. If `before` is set, only earlier versions are read."""
        versions = [
            version for version in self.versions() if before is None or version < before
        ]
        snapshot = max(
            (version for version in versions if version % SNAPSHOT_INTERVAL == 0),
            default=0,
        )
        active_versions = [version for version in versions if version >= snapshot]
        return (
            self._latest(self._scan(active_versions))
            if len(active_versions) > 1
            else self._scan(active_versions)
        )

    def _write(self, writer: DataFrameWriter, version: int) -> None:
        writer.parquet(self._path(version))

    def _scan(self, versions: Sequence[int]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*map(self._path, versions))

    def _path(self, version: int) -> str:
        return f"{self._folder.path}/version-{version:012d}"

    def _latest(self, df: DataFrame) -> DataFrame:
        # Keep the keys outside the struct so that Spark still knows the result is partitioned by them.
        latest = F.max_by(
            F.struct(*df.drop(*self._keys).columns), VERSION_COLUMN
        ).alias("row")
        return (
            df.groupBy(*self._keys)
            .agg(latest)
            .select(*self._keys, "row.*")
            .select(df.columns)
        )


class BucketedUpsertTable(UpsertTable):
    """An `UpsertTable` bucketed by its keys, so all versions of a key are in the same bucket.

    Selecting the latest row per key, writing a snapshot and joining on the keys do not shuffle stored rows. The number
    of `buckets` defaults to the session's shuffle partitions and is fixed by the first write.

    Spark only supports bucketing through its catalog, so reads register the versions as partitions of an external
    table `labelloom_<digest>`. The catalog entry is metadata only and is recreated if missing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        buckets: int | None = None,
    ):
        super().__init__(spark, path, schema, keys)
        if self._folder.has(LAYOUT_FILE):
            buckets = self._folder.read_json(LAYOUT_FILE)["buckets"]
        elif self.versions():
            raise ValueError(
                f"{path} holds a table without buckets; apply its deliveries to a new folder"
            )
        self.buckets = buckets or get_shuffle_partitions(spark)

    def _write(self, writer: DataFrameWriter, version: int) -> None:
        if not self._folder.has(LAYOUT_FILE):
            self._folder.write_json(LAYOUT_FILE, {"buckets": self.buckets})
        table_name = f"labelloom_{uuid.uuid4().hex}"
        bucketed_writer = writer.bucketBy(self.buckets, *self._keys).sortBy(*self._keys)
        bucketed_writer.saveAsTable(table_name, "parquet", path=self._location(version))
        self._spark.sql(f"drop table {table_name}")

    def _scan(self, versions: Sequence[int]) -> DataFrame:
        if not versions:
            return super()._scan(versions)
        table_ddl = f"""({self._schema}, stored_version bigint) using parquet partitioned by (stored_version)
            clustered by ({", ".join(self._keys)}) into {self.buckets} buckets location {_quote_sql_string(self._location())}"""
        table_name = f"labelloom_{hashlib.sha256(table_ddl.encode()).hexdigest()[:32]}"
        partition_specs = (
            f"partition (stored_version = {version}) location {_quote_sql_string(self._location(version))}"
            for version in versions
        )
        self._spark.sql(f"create table if not exists {table_name} {table_ddl}")
        self._spark.sql(
            f"alter table {table_name} add if not exists {' '.join(partition_specs)}"
        )
        self._spark.catalog.refreshTable(table_name)
        return (
            self._spark.table(table_name)
            .filter(F.col("stored_version").isin(*versions))
            .drop("stored_version")
        )

    def _location(self, version: int | None = None) -> str:
        """Return a fully qualified path, since the catalog resolves relative paths against the warehouse directory."""
        return Folder(
            self._spark, self._folder.path if version is None else self._path(version)
        ).qualified


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
