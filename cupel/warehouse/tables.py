"""A warehouse of Hive-partitioned Parquet tables, stored at `<root>/<layer>/<table>`.

A replacement is staged under `<root>/pending-changes` and committed by a marker file once all its
tables are written. Its partitions are then published in idempotent steps. A job that fails before
writing the marker changes no rows; one that fails afterwards is recovered on the next access to any
of its tables. A job may read the table that it replaces. An unpartitioned table stores its files in
a single fixed partition.

The schema is stored alongside the data, so reads do not scan file footers, columns added later read
as null in older files, and empty tables remain readable.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from threading import Lock
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cupel.functions.columns import quoted
from cupel.paths import StoragePath
from cupel.scratch import create_scratch_dir
from cupel.session import run_concurrently
from cupel.sources.literals import create_literal_df

DEFINITION_FILE = "_table.json"
PENDING_FOLDER = "pending-changes"
MARKER_FILE = "complete.json"
FIXED_PARTITION, FIXED_VALUE = "table_part", "all"
# Hive's placeholder for null or empty partition values, and the characters it escapes in paths.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")

# Raw payloads take several times more space with Snappy, Spark's default codec.
COMPRESSION = "zstd"
# Supported file formats. The CSV options preserve nulls, empty strings and surrounding whitespace.
FILE_OPTIONS = {
    "parquet": {"compression": COMPRESSION},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

# IDs of changes in progress in this application, which recovery must skip.
_active_changes: set[str] = set()
_commit_lock = Lock()


class SchemaConflict(ValueError):
    """Raised when a write would change a column's type or a table's format or partitioning."""


@dataclass(frozen=True)
class Table:
    """A table definition: its `layer.name`, key columns and storage layout."""

    name: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    # Whether to shuffle by partition before writing, to produce fewer, evenly sized files. This is
    # unnecessary if each write targets a single partition or is already sorted by partition.
    rebalance: bool = True

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z]\w*\.[A-Za-z]\w*", self.name):
            raise ValueError(f"a table is named layer.table, not {self.name!r}")

    @property
    def layer(self) -> str:
        return self.name.partition(".")[0]

    @property
    def folder_columns(self) -> tuple[str, ...]:
        return self.partition_by or (FIXED_PARTITION,)


@dataclass(frozen=True)
class Partitions:
    """A set of table partitions, identified by directories that may not exist yet.

    A predicate must be evaluated against a full partition listing. These paths are accessed
    directly, so the cost scales with the batch rather than the table's history.
    """

    folders: frozenset[str]

    @classmethod
    def of(cls, table: Table, df: DataFrame) -> Partitions:
        """Return the partitions that `df` would be written to. Collects one row per partition."""
        partition_values = [[FIXED_VALUE]]
        if table.partition_by:
            string_columns = [F.col(name).cast("string") for name in table.partition_by]
            partition_values = (
                df.select(*table.partition_by)
                .distinct()
                .select(*string_columns)
                .collect()
            )
        return cls(
            frozenset(_partition_dir(table, values) for values in partition_values)
        )


class Replacement(NamedTuple):
    """A partition overwrite for one table. See `Warehouse.replace_partitions` for the semantics."""

    table: Table
    rows: DataFrame
    processed: Column | Partitions | None = None
    # Whether to overwrite the table schema with that of `rows`; otherwise columns are only added.
    sets_schema: bool = False
    into: Mapping[str, object] | None = None

    @classmethod
    def whole(cls, table: Table, df: DataFrame) -> Replacement:
        return cls(table, df, F.lit(True), sets_schema=True)


class Warehouse:
    """Reads and writes the tables under `root`.

    While one application is writing a table, no other application may open it through this class.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._folder = StoragePath(spark, self.root)
        self._schema_lock = Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse on shared storage for the lifetime of this application."""
        return cls(spark, create_scratch_dir(spark, "warehouse"))

    def location(self, table: Table) -> str:
        return f"{self.root}/{_table_dir(table)}"

    def exists(self, table: Table) -> bool:
        self._finish_stopped_changes(table)
        return self._path(table, DEFINITION_FILE).exists()

    def has_rows(self, table: Table) -> bool:
        self._finish_stopped_changes(table)
        return _has_partition(
            self._folder / _table_dir(table), len(table.folder_columns)
        )

    def tables(self, layer: str = "*") -> list[Table]:
        """List the tables in `layer` (all layers by default), sorted by name."""
        definition_paths = (self._folder / f"{layer}/*/{DEFINITION_FILE}").matches()
        table_names = sorted(
            ".".join(path.split("/")[-3:-1]) for path in definition_paths
        )
        return [self._definition(Table(name))[0] for name in table_names]

    def schema(self, table: Table) -> StructType:
        self._finish_stopped_changes(table)
        return self._definition(table)[1]

    def read(
        self, table: Table, partitions: Column | Partitions | None = None
    ) -> DataFrame:
        """Read the table, optionally pruned to `partitions` (an explicit set or a predicate).

        Filtering afterwards gives the same rows, but makes Spark list every file in the table.
        """
        self._finish_stopped_changes(table)
        stored_table, schema = self._definition(table)
        paths = [self.location(table)]
        if partitions is not None:
            selected_folders = sorted(self._stored_among(table, partitions))
            paths = [f"{self.location(table)}/{folder}" for folder in selected_folders]
        if not paths:
            return create_literal_df(self.spark, [], schema)
        df = (
            self._reader(stored_table, schema)
            .load(paths)
            .selectExpr(*map(quoted, schema.names))
        )
        return _rewrite_csv_null_escapes(stored_table, df, r"^\\(\\+N)\z", "$1")

    def read_if_exists(self, table: Table) -> DataFrame | None:
        return self.read(table) if self.exists(table) else None

    def sql(self, query: str, **parameters: object) -> DataFrame:
        """Run SQL that references tables as `{layer.table}` and values as `:parameter`.

        Parameters, including lists, are bound as values and never interpolated into the query.
        """
        dfs_by_alias: dict[str, DataFrame] = {}

        def replace_placeholder(match: re.Match) -> str:
            if match[1] is None:
                return match[0] * 2
            alias = f"table{len(dfs_by_alias)}"
            dfs_by_alias[alias] = self.read(Table(match[1]))
            return f"{{{alias}}}"

        template = re.sub(r"\{(\w+\.\w+)\}|[{}]", replace_placeholder, query)
        literals = {name: F.lit(value) for name, value in parameters.items()}
        return self.spark.sql(
            template if dfs_by_alias else query, args=literals, **dfs_by_alias
        )

    def partitions(self, table: Table) -> DataFrame:
        """Return one row per partition, parsed from directory names without opening data files."""
        self._finish_stopped_changes(table)
        return self._listing(*self._definition(table)).drop("_folder")

    def append(
        self,
        table: Table,
        df: DataFrame,
        rebalance: bool = True,
        into: Mapping[str, object] | None = None,
    ) -> int:
        """Append rows, adding any new columns to the schema. Returns the number of rows written.

        `rebalance=False` skips the shuffle before the write, regardless of the table's setting.
        If all rows belong to one partition, pass its values as `into` to write them without a
        shuffle or a sort.
        """
        self._finish_stopped_changes(table)
        self._extend_schema(table, df.schema)
        observation = Observation()
        if table.partition_by and table.rebalance and rebalance and not into:
            df = df.hint("rebalance", *table.partition_by)
        df = _rewrite_csv_null_escapes(table, df, r"^(\\+N)\z", r"\\$1")
        df = df.observe(observation, F.count("*").alias("rows"))
        # Set partition values last, so the writer sees constants and does not sort by them.
        if not table.partition_by:
            df = df.withColumn(FIXED_PARTITION, F.lit(FIXED_VALUE))
        for name, value in (into or {}).items():
            df = df.withColumn(name, F.lit(value).cast(df.schema[name].dataType))
        self._write(table, df, "append")
        return observation.get["rows"]

    def replace(self, table: Table, df: DataFrame) -> int:
        """Overwrite the table's data and schema with `df`. Returns the number of rows written."""
        if not self.exists(table):
            return self.append(table, df)
        return self.replace_together(Replacement.whole(table, df))[0]

    def replace_partitions(
        self,
        table: Table,
        df: DataFrame,
        processed: Column | Partitions | None = None,
        into: Mapping[str, object] | None = None,
    ) -> int:
        """Overwrite the partitions present in `df` and leave the others untouched.

        `processed` identifies the partitions the run covered, as an explicit set or a predicate.
        Any of them that exist but receive no rows are truncated. See `append` for `into`. Returns
        the number of rows written.
        """
        if not self.has_rows(table):
            return self.append(table, df, into=into)
        return self.replace_together(Replacement(table, df, processed, into=into))[0]

    def replace_together(self, *replacements: Replacement) -> list[int]:
        """Commit replacements to several tables atomically, such as a table and its quarantine.

        The tables are written concurrently. Returns the number of rows written to each.
        """
        for table, df, _, sets_schema, _ in replacements:
            if self.exists(table) and sets_schema:
                self._writable_schema(table)
            else:
                self._extend_schema(table, df.schema)
        change_id = uuid4().hex
        staging = self._change(change_id)
        staging._folder.create_folder()
        _active_changes.add(change_id)
        try:
            row_counts = self._write_aside(staging, replacements)
            self._put_in_place(staging)
        finally:
            if not (staging._folder / MARKER_FILE).exists():
                staging._folder.remove_created_folder()
            _active_changes.discard(change_id)
        return row_counts

    def _change(self, change_id: str) -> Warehouse:
        """Return the staging warehouse that holds a change's new partitions."""
        return Warehouse(self.spark, f"{self.root}/{PENDING_FOLDER}/{change_id}")

    def _write_aside(
        self, staging: Warehouse, replacements: tuple[Replacement, ...]
    ) -> list[int]:
        writes = [
            partial(
                staging.append,
                replacement.table,
                replacement.rows,
                into=replacement.into,
            )
            for replacement in replacements
        ]
        row_counts = run_concurrently(self.spark, *writes)
        manifest = {}
        for table, _, processed, sets_schema, _ in replacements:
            folders_to_truncate = set()
            if processed is not None and self.has_rows(table):
                folders_to_truncate = self._stored_among(
                    table, processed
                ) - staging._partition_folders(table)
            manifest[table.name] = {
                "emptied": sorted(folders_to_truncate),
                "sets_schema": sets_schema,
            }
        temp_marker = staging._folder / "draft.json"
        temp_marker.write_text(json.dumps(manifest))
        temp_marker.move_to(staging._folder / MARKER_FILE)
        return row_counts

    def _put_in_place(self, staging: Warehouse) -> None:
        """Publish a change: move in new partitions, and overwrite or truncate others via Spark."""
        marker = staging._folder / MARKER_FILE
        for table_name, entry in json.loads(marker.read_text()).items():
            table, schema = staging._definition(Table(table_name))
            staged_folders = staging._partition_folders(table)
            existing_folders = self._stored_among(
                table, Partitions(frozenset([*staged_folders, *entry["emptied"]]))
            )
            if entry["sets_schema"]:
                self._define(table, schema)
            for folder in staged_folders - existing_folders:
                staging._path(table, folder).move_to(self._path(table, folder))
            if staged_folders & existing_folders:
                staged_df = staging._reader(table, schema).load(staging.location(table))
                self._write(table, staged_df, "overwrite")
            for folder in existing_folders.intersection(entry["emptied"]):
                self._overwrite_with_nothing(table, _parse_partition_values(folder))
        marker.move_to(staging._folder / "finished.json")

    def _finish_stopped_changes(self, table: Table) -> None:
        """Recover any change to the table that was committed but not fully published.

        The staging directory is not removed, since it may belong to another run.
        """
        for marker in (self._folder / f"{PENDING_FOLDER}/*/{MARKER_FILE}").matches():
            if (change_id := marker.split("/")[-2]) not in _active_changes:
                staging = self._change(change_id)
                with _commit_lock:
                    affects_table = staging._path(table, DEFINITION_FILE).exists()
                    if affects_table and (staging._folder / MARKER_FILE).exists():
                        self._put_in_place(staging)

    def _path(self, table: Table, child: str) -> StoragePath:
        return self._folder / f"{_table_dir(table)}/{child}"

    def _definition(self, table: Table) -> tuple[Table, StructType]:
        definition_path = self._path(table, DEFINITION_FILE)
        if not definition_path.exists():
            raise LookupError(f"there is no table {table.name} in {self.root}")
        definition = json.loads(definition_path.read_text())
        key = tuple(definition["key"])
        partition_by = tuple(definition["partition_by"])
        stored_table = Table(
            table.name,
            key,
            partition_by,
            definition["file_format"],
            definition["rebalance"],
        )
        return stored_table, StructType.fromJson(definition["schema"])

    def _define(self, table: Table, schema: StructType) -> None:
        definition = {**asdict(table), "schema": schema.jsonValue()}
        self._path(table, DEFINITION_FILE).write_text(json.dumps(definition))

    def _writable_schema(self, table: Table) -> StructType:
        stored_table, schema = self._definition(table)
        if (stored_table.file_format, stored_table.partition_by) != (
            table.file_format,
            table.partition_by,
        ):
            raise SchemaConflict(
                f"{table.name} is {stored_table.file_format} partitioned by {stored_table.partition_by}"
            )
        return schema

    def _extend_schema(self, table: Table, incoming_schema: StructType) -> None:
        """Create the table or add columns to it. Columns are never dropped or retyped."""
        with self._schema_lock:
            if self._path(table, DEFINITION_FILE).exists():
                fields = {
                    field.name.lower(): field for field in self._writable_schema(table)
                }
            elif self._path(table, "*").has_matches():
                raise FileExistsError(
                    f"{self.location(table)} holds files of something else"
                )
            else:
                fields = {}
            existing_field_count = len(fields)
            for field in incoming_schema.toNullable():
                stored_type = fields.setdefault(
                    field.name.lower(), field
                ).dataType.simpleString()
                if stored_type != field.dataType.simpleString():
                    raise SchemaConflict(
                        f"{table.name}.{field.name} is {stored_type}, "
                        f"not {field.dataType.simpleString()}"
                    )
            if len(fields) > existing_field_count:
                self._define(table, StructType(list(fields.values())))

    def _write(self, table: Table, df: DataFrame, mode: str) -> None:
        writer = df.write.format(table.file_format).options(
            **FILE_OPTIONS[table.file_format]
        )
        writer = writer.mode(mode).option("partitionOverwriteMode", "dynamic")
        # With the default attempt ID, this job would also commit files left by a crashed job.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", uuid4().int % 2**31
        )
        writer.partitionBy(*table.folder_columns).save(self.location(table))

    def _reader(self, table: Table, schema: StructType) -> DataFrameReader:
        reader = self.spark.read.format(table.file_format).schema(schema)
        return reader.options(
            **FILE_OPTIONS[table.file_format], basePath=self.location(table)
        )

    def _partition_folders(self, table: Table) -> set[str]:
        """Return the partition directories, relative to the table location."""
        paths = self._path(table, _partition_glob(table)).matches()
        return {
            "/".join(path.split("/")[-len(table.folder_columns) :]) for path in paths
        }

    def _stored_among(self, table: Table, partitions: Column | Partitions) -> set[str]:
        """Return the directories of the given `partitions` that contain rows."""
        if isinstance(partitions, Partitions):
            return {
                folder
                for folder in partitions.folders
                if self._path(table, folder).exists()
            }
        matching_df = self._listing(*self._definition(table)).filter(partitions)
        return {row[0] for row in matching_df.select("_folder").collect()}

    def _listing(self, table: Table, schema: StructType) -> DataFrame:
        partition_columns = table.folder_columns
        rows = [
            [folder, *_parse_partition_values(folder)]
            for folder in self._partition_folders(table)
        ]
        string_schema = StructType(
            [
                StructField(name, StringType())
                for name in ("_folder", *partition_columns)
            ]
        )
        column_types = {field.name: field.dataType for field in schema}
        listing_df = create_literal_df(self.spark, rows, string_schema)
        return listing_df.withColumns(
            {name: F.col(name).cast(column_types[name]) for name in table.partition_by}
        )

    def _overwrite_with_nothing(
        self, table: Table, partition_values: list[str | None]
    ) -> None:
        """Truncate a partition by static overwrite, as dynamic mode skips it without new rows."""
        partition_columns = table.folder_columns
        reader = self._reader(*self._definition(table)).option(
            "partitionOverwriteMode", "static"
        )
        target_df = reader.load(self.location(table))
        partition_spec = ", ".join(
            f"{quoted(name)} = :value{index}"
            for index, name in enumerate(partition_columns)
        )
        self.spark.sql(
            f"INSERT OVERWRITE {{target}} PARTITION ({partition_spec}) SELECT * FROM {{nothing}}",
            args={
                f"value{index}": value for index, value in enumerate(partition_values)
            },
            target=target_df,
            nothing=create_literal_df(
                self.spark, [], target_df.drop(*partition_columns).schema
            ),
        )


def _table_dir(table: Table) -> str:
    return table.name.replace(".", "/")


def _has_partition(folder: StoragePath, depth: int) -> bool:
    """Check for a partition directory with a depth-first search that stops at the first match."""
    children = (folder / name for name in folder.child_names() if "=" in name)
    return depth == 0 or any(_has_partition(child, depth - 1) for child in children)


def _partition_dir(table: Table, values: Sequence[str | None]) -> str:
    def escape(text: str) -> str:
        return PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", text)

    column_values = zip(table.folder_columns, values)
    return "/".join(
        f"{escape(name)}={escape(value or NULL_PARTITION)}"
        for name, value in column_values
    )


def _partition_glob(table: Table) -> str:
    return "/".join(f"{name}=*" for name in table.partition_by) or "*=*"


def _parse_partition_values(folder: str) -> list[str | None]:
    values = (unquote(segment.partition("=")[2]) for segment in folder.split("/"))
    return [None if value == NULL_PARTITION else value for value in values]


def _rewrite_csv_null_escapes(
    table: Table, df: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    """Add or remove the extra backslash that escapes strings resembling the CSV null marker."""
    if table.file_format != "csv":
        return df
    string_columns = {name for name, dtype in df.dtypes if dtype == "string"} - set(
        table.partition_by
    )
    return df.withColumns(
        {
            name: F.regexp_replace(quoted(name), pattern, replacement)
            for name in string_columns
        }
    )
