"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

import json
import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Spark creates this marker file when a write completes, provided the option below is enabled.
SUCCESS_MARKER = "_SUCCESS"
MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class Folder:
    """A directory accessed through the Hadoop FileSystem API, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._path_type = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_type(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI. A path without a scheme resolves to the cluster's default file system."""
        return (
            self._files.makeQualified(self._path_type(self.path))
            .toUri()
            .toASCIIString()
        )

    @property
    def qualified(self) -> str:
        """The fully qualified path without percent-encoding, as Spark expects it."""
        return self._files.makeQualified(self._path_type(self.path)).toString()

    def _entry(self, name: str):
        return self._path_type(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the file or directory `name` exists."""
        return self._files.exists(self._entry(name))

    def size(self) -> int:
        """Return the total size of all files in the directory, in bytes."""
        return self._files.getContentSummary(self._path_type(self.path)).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._entry(pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subdirectories."""
        entries = self._files.listStatus(self._path_type(self.path))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def finished_writes(self, pattern: str) -> list[str]:
        """Return the sorted subdirectories that match a glob pattern and contain a `_SUCCESS` marker."""
        return [path.split("/")[0] for path in self.find(f"{pattern}/{SUCCESS_MARKER}")]

    def read_json(self, name: str):
        """Read and parse a small JSON file."""
        with closing(self._files.open(self._entry(name))) as stream:
            return json.loads(stream.readAllBytes())

    def write_json(self, name: str, content) -> None:
        """Create or overwrite a small JSON file."""
        self.write_file(name, f"{json.dumps(content)}\n".encode())

    def write_file(self, name: str, content: bytes) -> None:
        """Create or overwrite a small file."""
        with closing(self._files.create(self._entry(name), True)) as stream:
            stream.write(content)

    def publish(self, staged_path: str, name: str) -> None:
        """Rename a staged file to its final `name`, overwriting any existing file."""
        rename_enum = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context_class = getattr(self._jvm, "org.apache.hadoop.fs.FileContext")
        context = context_class.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        self._files.mkdirs(self._entry(name).getParent())
        context.rename(self._entry(staged_path), self._entry(name), options)

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a unique name for a hidden staging directory, and delete the directory on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.discard(name)

    def discard(self, name: str) -> None:
        """Recursively delete a subdirectory that this run wrote and no longer needs."""
        self._files.delete(self._entry(name), True)


def task_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a `Folder.uri` to an Arrow file system and path, for use inside executor tasks."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def report(spark: SparkSession, output_dir: str, **figures) -> None:
    """Log a job's metrics and write them to `report.json` in its output directory."""
    log.info(
        "%s: %s",
        output_dir,
        ", ".join(f"{name} {value}" for name, value in figures.items()),
    )
    Folder(spark, output_dir).write_json("report.json", figures)
