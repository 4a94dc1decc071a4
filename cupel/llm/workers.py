"""Utilities for running this package's Python code on executors over Arrow batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cupel.functions.columns import ColumnOrName, or_else
from cupel.paths import StoragePath
from cupel.scratch import create_scratch_dir

PACKAGE_DIR = Path(__file__).resolve().parents[1]
ARCHIVE_NAME = "cupel-workers.zip"

# Approximate bytes of text converted to Python objects at a time.
CHUNK_BYTES = 4 << 20

_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on executors where it is not installed.

    Skipped if the package was imported from an archive, since `--py-files` has already shipped it.
    """
    sc = spark.sparkContext
    with _ship_lock:
        already_shipped = any(file.endswith(ARCHIVE_NAME) for file in sc.listFiles)
        if already_shipped or not PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(PACKAGE_DIR.rglob("*.py")):
                name = module.relative_to(PACKAGE_DIR.parent).as_posix()
                archive.writestr(name, module.read_bytes())
        location = f"{create_scratch_dir(spark, 'code')}/{ARCHIVE_NAME}"
        archive_path = StoragePath(spark, location)
        archive_path.write_bytes(buffer.getvalue())
        sc.addPyFile(archive_path.uri())


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.make_valid_utf8(or_else(text, ""))


def chunk_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive ranges that each fit in `limit`, excluding their last item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])


def chunk_text_ranges(
    texts: pa.Array, limit: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Split a batch into index ranges of about `limit` bytes each, keeping every text intact."""
    return chunk_ranges_by_size(pc.binary_length(texts).to_numpy() + 1, limit)


def rebatch(batches: Iterable[pa.RecordBatch], target_rows: int) -> Iterator[pa.Table]:
    """Combine small batches into tables of about `target_rows` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def apply_text_udf(
    df: DataFrame,
    func: Callable,
    return_type: str,
    text: ColumnOrName,
    *extra_columns: ColumnOrName,
) -> Column:
    """Apply `func(text, *extra_columns)` per row in an Arrow UDF, for whole-text processing."""
    ship_package(df.sparkSession)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for start, end in chunk_text_ranges(columns[0]):
            arguments = [column[start:end].to_pylist() for column in columns]
            results.append(pa.array(list(map(func, *arguments)), arrow_type))
        return pa.concat_arrays(results)

    return F.arrow_udf(apply, return_type)(sanitize_text(text), *extra_columns)
