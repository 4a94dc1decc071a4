"""Distributed listing and reading of folders with many files.

Spark's file sources collect the whole listing on the driver, using one task per subfolder. Here
the listing stays in a DataFrame, and the driver only checks whether there is another level to list.
"""

from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.scratch import stage
from cupel.sources.literals import create_literal_df

# `below` is the path relative to the root folder. `length` is null for subfolders.
ENTRY_SCHEMA = "below string, length bigint, written_ms bigint"
ENTRIES_PER_BATCH = 10_000
BYTES_PER_BATCH = 8 << 20
BYTES_PER_TASK = 128 << 20


def is_reachable(uri: str) -> bool:
    """Return whether PyArrow can access `uri` as a folder. Some filesystems require Hadoop."""
    try:
        fs, root = FileSystem.from_uri(uri)
        return fs.get_file_info(root).type == FileType.Directory
    except (pa.ArrowException, OSError, ValueError, ImportError):
        return False


def list_files(spark: SparkSession, uri: str, pattern: str = "*") -> DataFrame:
    """Recursively list files whose names match `pattern`, skipping those Spark treats as hidden."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(ENTRY_SCHEMA))

    def is_hidden(name: str) -> bool:
        return (
            name[0] == "."
            or (name[0] == "_" and "=" not in name)
            or name.endswith("._COPYING_")
        )

    def iter_entries(folders: Iterator[str]) -> Iterator[dict]:
        fs, root = FileSystem.from_uri(uri)
        for folder in folders:
            for entry in fs.get_file_info(
                FileSelector(root + folder, allow_not_found=True)
            ):
                if is_hidden(entry.base_name):
                    continue
                row = {"below": f"{folder}/{entry.base_name}"}
                if entry.type == FileType.Directory:
                    yield row
                elif entry.is_file and fnmatchcase(entry.base_name, pattern):
                    yield row | {
                        "length": entry.size,
                        "written_ms": entry.mtime_ns // 10**6,
                    }

    def list_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = iter_entries(
            folder for batch in batches for folder in batch["below"].to_pylist()
        )
        while chunk := list(islice(entries, ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    levels, folders = [], create_literal_df(spark, [[""]], "below string")
    while True:
        levels.append(stage(folders.mapInArrow(list_level, ENTRY_SCHEMA)))
        folders = levels[-1].where(F.col("length").isNull()).select("below")
        if folders.isEmpty():
            return reduce(DataFrame.union, levels).dropna(subset=["length"])
        folders = folders.repartition(spark.sparkContext.defaultParallelism)


def with_content(files: DataFrame, uri: str) -> DataFrame:
    """Add each file's bytes as `content`. A task buffers a few megabytes, or one large file."""

    def read_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for end, relative_path in enumerate(batch["below"].to_pylist(), 1):
                with fs.open_input_file(root + relative_path) as file:
                    buffer.append(file.read())
                buffered_bytes += len(buffer[-1])
                if buffered_bytes >= BYTES_PER_BATCH or end == len(batch):
                    metadata = batch.slice(end - len(buffer), len(buffer))
                    yield metadata.append_column(
                        "content", pa.array(buffer, pa.binary())
                    )
                    buffer, buffered_bytes = [], 0

    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    tasks = max(
        files.sparkSession.sparkContext.defaultParallelism,
        total_bytes // BYTES_PER_TASK,
    )
    schema = StructType(list(files.schema)).add("content", "binary")
    return files.repartition(tasks, "below").mapInArrow(read_content, schema)
