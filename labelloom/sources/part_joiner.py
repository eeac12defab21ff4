"""Concatenate part files into single files on the executors, on any Hadoop-compatible file system.

`PartJoiner.java` copies the bytes.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from labelloom.sources.java_functions import register_java_udf
from labelloom.sources.storage import Folder


def concat_files(
    spark: SparkSession,
    folder: Folder,
    headers: Mapping[str, bytes],
    parts: Mapping[str, Sequence[str]],
) -> dict[str, str]:
    """For each subfolder in `headers`, write a new file containing its header followed by its files in `parts`.

    Each file is written by one task that only streams bytes. Return a mapping from subfolder to the new file's path,
    relative to `folder`.
    """
    if not headers:
        return {}
    concat_udf = register_java_udf(spark, "PartJoiner", "string", opens_files=True)
    part_lists = ["\n".join(parts.get(parent, ())) for parent in headers]
    manifest = pa.table(
        {"parent": list(headers), "header": list(headers.values()), "parts": part_lists}
    )
    output_name = concat_udf(
        F.concat(F.lit(f"{folder.path}/"), "parent"), "header", "parts"
    )
    manifest_df = spark.createDataFrame(manifest).repartitionByRange(
        len(headers), "parent"
    )
    return {
        parent: f"{parent}/{name}"
        for parent, name in manifest_df.select("parent", output_name).collect()
    }


def concat_part_files(
    spark: SparkSession, folder: Folder, part_paths: list[str], header: str
) -> list[str]:
    """Concatenate each subfolder's Spark part files, in order, into a new file that starts with `header`.

    Both `part_paths` and the returned paths are relative to `folder`.
    """
    names_by_parent = defaultdict(list)
    for part_path in part_paths:
        parent, _, name = part_path.rpartition("/")
        names_by_parent[parent].append(name)
    sorted_parts = {
        parent: sorted(names, key=_place) for parent, names in names_by_parent.items()
    }
    return list(
        concat_files(
            spark, folder, dict.fromkeys(names_by_parent, header.encode()), sorted_parts
        ).values()
    )


def _place(name: str) -> tuple[int, ...]:
    """Return a part file's numeric sort key: (task ID, file counter).

    Sorting by name gives the wrong order once the numbers exceed their zero padding.
    """
    return tuple(map(int, re.match(r"part-(\d+)-.*[.-]c(\d+)\.", name).groups()))
