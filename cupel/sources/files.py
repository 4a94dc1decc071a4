"""Read landing files into DataFrames and decode their records.

Each file is one row `(file_id, file_name, ds, content)`; files are the unit of parallelism.
"""

from collections.abc import Iterator
from datetime import date
from itertools import accumulate
from string import punctuation
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.functions.columns import ColumnOrName, or_else
from cupel.functions.dates import EPOCH, time_literal
from cupel.paths import StoragePath
from cupel.sources import decoders, exact_json, folders

# Pickle the decoders by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(decoders)
cloudpickle.register_pickle_by_value(exact_json)

# Characters that are special in Hadoop globs but not in Python's fnmatch patterns.
HADOOP_GLOB_CHARS = frozenset("{^\\")
FILE_IDENTITY_COLUMNS = ("ds", "file_name", "file_id", "file_hash")
DECODED_SCHEMA = """
    ds date, file_name string, file_id bigint, file_hash string, file_format string,
    rule string, details string, columns array<string>, records bigint,
    cells array<map<string, string>>
"""


def read_landing_folder(
    spark: SparkSession,
    folder: str,
    ds: date | None = None,
    pattern: str = "*",
    processed: DataFrame | None = None,
    wanted: Column | None = None,
    content: bool = True,
) -> DataFrame:
    """Recursively read the files whose names match `pattern`, without moving or modifying them.

    Names starting with "." or "_" mark in-progress uploads and are skipped. The landing date is
    `ds` if given, else the date of a `ds=yyyy-MM-dd` folder in the file's path, else the date of
    `landed_at`, the modification time (null for empty files). `file_id` is a hash of the path and
    that time. Files are excluded if their id is in `processed` or they do not match `wanted`, a
    predicate on these columns. If `content` is False, no file is opened.

    Listing runs on the executors, or on the driver if the filesystem or glob requires Hadoop.
    """
    location = StoragePath(spark, folder)
    uri = quote(location.uri(), safe=punctuation)
    on_executors = HADOOP_GLOB_CHARS.isdisjoint(pattern) and folders.is_reachable(uri)
    if on_executors:
        files = _list_on_executors(spark, uri, pattern, processed)
    else:
        files = _list_through_hadoop(spark, folder, pattern, processed)

    landed_at = F.timestamp_add("MICROSECOND", F.col("written"), time_literal(EPOCH))
    path_date = F.regexp_extract("path", r"/ds=(\d{4}-\d\d-\d\d)/", 1).try_cast("date")
    files = files.withColumns(
        {
            "file_name": F.substring_index("path", "/", -1),
            "ds": F.coalesce(F.lit(ds), path_date, landed_at.cast("date")),
            "landed_at": landed_at,
        }
    )
    if wanted is not None:
        files = files.where(wanted)
    if not content:
        return files.select("file_id", "file_name", "ds", "landed_at")
    if on_executors:
        files = folders.with_content(files, uri)
    return files.select(
        "file_id",
        "file_name",
        "ds",
        or_else("content", b"").alias("content"),
        "landed_at",
    )


def _list_on_executors(
    spark: SparkSession, uri: str, pattern: str, processed: DataFrame | None
) -> DataFrame:
    """List files with Hadoop-style paths and times, so both listing methods give the same ids."""
    root = unquote(uri).replace(":///", ":/", 1).rstrip("/")
    listing = folders.list_files(spark, uri, pattern).withColumns(
        {
            "path": F.concat(F.lit(root), "below"),
            "written": F.when(F.col("length") > 0, F.col("written_ms") * 1000),
        }
    )
    files = listing.withColumn("file_id", F.xxhash64("path", "written"))
    return files if processed is None else files.join(processed, "file_id", "left_anti")


def _list_through_hadoop(
    spark: SparkSession, folder: str, pattern: str, processed: DataFrame | None
) -> DataFrame:
    """List files with their `content`, without opening any older than the oldest new file."""
    reader = spark.read.format("binaryFile").options(pathGlobFilter=pattern)
    listing = reader.option("recursiveFileLookup", "true").load(folder)
    mtime = F.unix_micros("modificationTime")
    files = listing.withColumns(
        {"written": mtime, "file_id": F.xxhash64("path", mtime)}
    )
    empty = _find_empty_files(listing).withColumn("file_id", F.xxhash64("path"))
    if processed is not None:
        files, empty = (
            df.join(processed, "file_id", "left_anti") for df in (files, empty)
        )
        min_mtime = F.lit(files.agg(F.min(mtime)).first()[0]).cast("bigint")
        files = files.where(F.col("modificationTime") >= F.timestamp_micros(min_mtime))
    return files.unionByName(empty, allowMissingColumns=True)


def _find_empty_files(listing: DataFrame) -> DataFrame:
    """Return the paths that Spark lists but yields no row for, so they can be quarantined too.

    Spark's existing file listing is converted to a DataFrame without leaving the JVM.
    """
    spark = listing.sparkSession
    uris = spark._jsparkSession.createDataset(
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(listing._jdf.inputFiles())
        .toSeq(),
        getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING(),
    )
    decoded = F.url_decode(F.replace("value", F.lit("+"), F.lit("%2B")))
    paths = DataFrame(uris.toDF(), spark).select(
        F.regexp_replace(decoded, r"^(\w+:/)//", "$1")
    )
    return paths.toDF("path").join(listing.select("path"), "path", "left_anti")


def to_raw_payloads(files: DataFrame) -> DataFrame:
    """Convert landed API responses, one per file, to rows with the full unparsed payload."""
    return files.select(
        F.col("file_id").alias("response_id"),
        F.col("file_name").alias("source_file"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("payload"),
        F.coalesce("landed_at", time_literal(EPOCH)).alias("ingested_at"),
    )


def flatten_json_objects(
    json_column: ColumnOrName, listed_under: str, unfolded: str
) -> Column:
    """Apply `exact_json.flatten_objects` to small payloads whose values must stay verbatim."""

    def flatten(texts: pa.Array) -> pa.Array:
        parsed = [
            exact_json.flatten_objects(text.as_py(), listed_under, unfolded)
            for text in texts
        ]
        return pa.array(parsed, pa.list_(decoders.RECORD))

    return F.arrow_udf(flatten, "array<map<string, string>>")(json_column)


def with_file_hash(files: DataFrame) -> DataFrame:
    return files.withColumn("file_hash", F.sha2("content", 256))


def decode_files(files: DataFrame, spec: decoders.FileSpec | None = None) -> DataFrame:
    """Decode hashed files in the tasks that read them, validating against `spec` if given.

    Each file yields one row of `cells` per bounded chunk of records, plus a summary row without
    cells. The summary holds either the violated `rule`, which invalidates the file's chunks, or
    its `columns` and `records` count. Chunks are streamed to avoid buffering whole decoded files.
    """
    schema = StructType.fromDDL(DECODED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    metadata_schema = arrow_schema.remove(len(arrow_schema) - 1)

    def iter_file_rows(file: dict) -> Iterator[tuple[dict, pa.MapArray | None]]:
        name = file["file_name"]
        content = file.pop("content")
        file["file_format"] = decoders.detect_format(name)
        if spec is None:
            chunks = decoders.decode_file(name, content)
        else:
            chunks = decoders.decode_and_validate(name, content, spec)
        columns, record_count = {}, 0
        try:
            for chunk in chunks:
                columns |= dict.fromkeys(chunk.keys.unique().to_pylist())
                record_count += len(chunk)
                yield file, chunk
            yield file | {"columns": list(columns), "records": record_count}, None
        except decoders.FileRejectedError as error:
            yield file | {"rule": error.rule, "details": str(error)}, None

    def to_record_batch(rows: list[tuple[dict, pa.MapArray | None]]) -> pa.RecordBatch:
        metadata, chunks = zip(*rows)
        cells = pa.ListArray.from_arrays(
            [0, *accumulate(len(chunk or ()) for chunk in chunks)],
            pa.concat_arrays([pa.array([], decoders.RECORD), *filter(None, chunks)]),
            mask=pa.array([chunk is None for chunk in chunks]),
        )
        return pa.RecordBatch.from_pylist(metadata, metadata_schema).append_column(
            "cells", cells
        )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_records = [], 0
        for file in (file for batch in batches for file in batch.to_struct_array()):
            for metadata, chunk in iter_file_rows(file.as_py()):
                buffer.append((metadata, chunk))
                buffered_records += len(chunk) if chunk else 1
                if buffered_records >= decoders.RECORDS_PER_CHUNK:
                    yield to_record_batch(buffer)
                    buffer, buffered_records = [], 0
        if buffer:
            yield to_record_batch(buffer)

    return files.select(*FILE_IDENTITY_COLUMNS, "content").mapInArrow(decode, schema)


def read_csv_seed(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a manually maintained lookup CSV, failing on a header mismatch or a malformed line."""
    options = {
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "escape": '"',
        "multiLine": "true",
    }
    return spark.read.options(**options).csv(path, schema, header=True)
