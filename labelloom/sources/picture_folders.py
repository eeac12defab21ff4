"""The `picture_folders` data source, for folders with many small image files.

Spark's built-in file sources list files on the driver, and skip empty files and names that start with `_` or `.`. This
source lists files on the executors, so the driver only sees the folder names.

    spark.dataSource.register(PictureFolders)
    spark.read.format("picture_folders").option("ending", ".jpg").load(["file:///data/train", "file:///data/test"])

Each row has `file_path` (`<folder name>/<file name>`), `folder_uri`, `n_bytes` and `modified_at`. Files are only opened
if the read schema includes a binary `content` column.
"""

import json
import math
import os
import zlib
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache, partial
from itertools import groupby, islice, product
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from labelloom.session import materialise
from labelloom.sizing import SPLIT_BYTES, compute_num_tasks
from labelloom.sources.storage import Folder, task_file_system
from labelloom.sources.tables import ddl_to_arrow_schema, get_table_schema

LISTING_SCHEMA = (
    "file_path string, folder_uri string, n_bytes bigint, modified_at timestamp_ntz"
)
MAX_LISTING_TASKS = 16
FILES_PER_BATCH = 4096
BYTES_PER_BATCH = 1 << 24

# Request readahead for the first PREFETCH_BYTES of PREFETCH_FILES files before reading any of them.
PREFETCH_FILES = 64
PREFETCH_BYTES = 1 << 16

# Files may be skewed towards one folder, so with up to this many folders, each is listed using all cores.
FULL_PARALLELISM_FOLDERS = 2

# Opening a file costs about as much as reading this many bytes.
FILE_OPEN_COST_BYTES = 1 << 14

# JPEG data gains nothing from dictionary encoding or compression. Small pages keep single-image index lookups cheap.
PICTURE_TABLE_WRITE_OPTIONS = {
    "parquet.enable.dictionary#content": "false",
    "parquet.page.size": str(256 << 10),
    "parquet.page.size.row.check.min": "1",
}


class PictureFolders(DataSource):
    """A data source that lists the files in the given folder URIs, non-recursively.

    The `ending` option filters file names by suffix, and `listers` sets the number of tasks per mounted folder.
    """

    @classmethod
    def name(cls) -> str:
        """Return the format name."""
        return "picture_folders"

    def schema(self) -> str:
        """Return the file listing schema."""
        return LISTING_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        """Create a reader for any subset of the listing columns and `content`."""
        return _FolderReader(self.options, to_arrow_schema(schema))


class _FolderReader(DataSourceReader):
    """A reader that shards the listing of each mounted folder across tasks.

    On a mounted file system, listing names is cheap but each `stat` call costs a round trip, so several tasks scan the
    names and each stats only the files that hash to its shard. Object stores return sizes and modification times with
    the names, so each of their folders is listed by a single task.
    """

    def __init__(self, options: Mapping[str, str], layout: pa.Schema):
        self._folders = json.loads(options.get("paths", "[]")) + [
            uri for uri in [options.get("path")] if uri
        ]
        self._ending = options.get("ending", "")
        self._listers = int(options.get("listers", MAX_LISTING_TASKS))
        self._layout = layout

    def partitions(self) -> list[InputPartition]:
        mounted_uris = [
            uri
            for uri in self._folders
            if isinstance(task_file_system(uri)[0], LocalFileSystem)
        ]
        shards = [
            (uri, shard_id, self._listers)
            for uri, shard_id in product(mounted_uris, range(self._listers))
        ]
        return list(
            map(
                InputPartition,
                shards
                + [(uri, 0, 1) for uri in self._folders if uri not in mounted_uris],
            )
        )

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return iter(())
        return _project_listing(
            _list_folder_shard(*partition.value, self._ending), self._layout
        )


def _list_folder_shard(
    uri: str, shard_id: int, num_shards: int, ending: str
) -> Iterator[pa.RecordBatch]:
    """List one shard of a folder as record batches with `LISTING_SCHEMA`."""
    fs, path = task_file_system(uri.rstrip("/"))
    if isinstance(fs, LocalFileSystem):
        files = _scan_mounted(path, shard_id, num_shards, ending)
    else:
        file_infos = (
            entry for entry in fs.get_file_info(FileSelector(path)) if entry.is_file
        )
        files = (
            (entry.base_name, entry.size, entry.mtime_ns)
            for entry in file_infos
            if entry.base_name.endswith(ending)
        )
    folder_name = path.rpartition("/")[2]
    while chunk := list(islice(files, FILES_PER_BATCH)):
        names, sizes, mtimes = zip(*chunk)
        yield pa.record_batch(
            {
                "file_path": pa.array(
                    [f"{folder_name}/{name}" for name in names], pa.string()
                ),
                "folder_uri": pa.repeat(uri, len(names)),
                "n_bytes": pa.array(sizes, pa.int64()),
                "modified_at": pa.array(
                    [mtime_ns // 1000 for mtime_ns in mtimes], pa.timestamp("us")
                ),
            }
        )


def _scan_mounted(
    path: str, shard_id: int, num_shards: int, ending: str
) -> Iterator[tuple[str, int, int]]:
    """Yield (name, size, mtime_ns) for each file whose name ends with `ending` and hashes to `shard_id`."""
    suffix = os.fsencode(ending)
    with os.scandir(os.fsencode(path)) as entries:
        for entry in entries:
            if (
                zlib.crc32(entry.name) % num_shards == shard_id
                and entry.name.endswith(suffix)
                and entry.is_file()
            ):
                file_stat = entry.stat()
                yield os.fsdecode(entry.name), file_stat.st_size, file_stat.st_mtime_ns


def _project_listing(
    listing: Iterable[pa.RecordBatch], layout: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Project `listing` onto the schema `layout`, reading the files only if it includes `content`."""
    for batch in _read_file_contents(listing) if "content" in layout.names else listing:
        yield pa.record_batch(
            [batch[field.name].cast(field.type) for field in layout], schema=layout
        )


def _read_file_contents(listing: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each file's `content` to `listing`, yielding batches of bounded size."""
    resolve_uri = lru_cache(task_file_system)
    for batch in listing:
        files = zip(batch["folder_uri"].to_pylist(), batch["file_path"].to_pylist())
        start, contents, buffered_bytes = 0, [], 0
        for uri, folder_files in groupby(files, itemgetter(0)):
            fs, folder = resolve_uri(uri)
            for content in _read(
                fs, (f"{folder}/{path.rpartition('/')[2]}" for _, path in folder_files)
            ):
                contents.append(content)
                buffered_bytes += len(content)
                end = start + len(contents)
                if (
                    buffered_bytes >= BYTES_PER_BATCH
                    or len(contents) == FILES_PER_BATCH
                    or end == batch.num_rows
                ):
                    columns = [
                        *batch[start:end].columns,
                        pa.array(contents, pa.binary()),
                    ]
                    start, contents, buffered_bytes = end, [], 0
                    yield pa.record_batch(columns, [*batch.schema.names, "content"])


def _read(fs: FileSystem, paths: Iterator[str]) -> Iterator[bytes]:
    """Yield each file's content. On mounted file systems, files are prefetched in chunks to overlap disk I/O."""
    if not isinstance(fs, LocalFileSystem) or not hasattr(os, "posix_fadvise"):
        for path in paths:
            with fs.open_input_stream(path, None) as stream:
                yield stream.read()
        return
    while chunk := list(islice(paths, PREFETCH_FILES)):
        open_fds = []
        try:
            for path in chunk:
                open_fds.append(os.open(path, os.O_RDONLY))
                os.posix_fadvise(
                    open_fds[-1], 0, PREFETCH_BYTES, os.POSIX_FADV_WILLNEED
                )
            for fd in open_fds:
                yield b"".join(iter(partial(os.read, fd, PREFETCH_BYTES), b""))
        finally:
            for fd in open_fds:
                os.close(fd)


def picture_folders(spark: SparkSession, root: str) -> list[str]:
    """List the immediate subfolders of `root`. Raise ValueError if `root` does not exist."""
    if not (folder := Folder(spark, root)).has(""):
        raise ValueError(f"there is no folder {root}")
    return [f"{folder.path}/{name}" for name in folder.subfolders()]


def list_picture_folders(
    spark: SparkSession, *folders: str, ending: str = ""
) -> DataFrame:
    """List the files in `folders` whose names end with `ending` as `LISTING_SCHEMA` rows, without opening them."""
    spark.dataSource.register(PictureFolders)
    cores_per_folder = spark.sparkContext.defaultParallelism / max(
        len(folders) / FULL_PARALLELISM_FOLDERS, 1
    )
    num_shards = min(MAX_LISTING_TASKS, max(2, math.ceil(cores_per_folder)))
    reader = (
        spark.read.format(PictureFolders.name())
        .schema(LISTING_SCHEMA)
        .options(ending=ending, listers=num_shards)
    )
    return reader.load([Folder(spark, folder).uri for folder in folders])


def read_picture_folders(
    spark: SparkSession, *folders: str, ending: str = ""
) -> DataFrame:
    """Read the matching files in `folders`, including empty ones, as `image_files` rows sorted by path."""
    return read_listed_files(
        materialise(list_picture_folders(spark, *folders, ending=ending))
    )


def read_listed_files(listing: DataFrame) -> DataFrame:
    """Read the files in a materialised `listing` as `image_files` rows sorted by path.

    Only the listing is repartitioned and sorted, so file content is never shuffled. The number of partitions scales
    with the total file size.
    """
    cost_bytes = (
        listing.agg(F.sum(F.col("n_bytes") + FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    partitioned_df = listing.repartitionByRange(
        compute_num_tasks(listing.sparkSession, cost_bytes, SPLIT_BYTES), "file_path"
    )
    read_files = partial(
        _project_listing, layout=ddl_to_arrow_schema(get_table_schema("image_files"))
    )
    return partitioned_df.sortWithinPartitions("file_path").mapInArrow(
        read_files, get_table_schema("image_files")
    )
