"""Decode a landed file's bytes into string records within an executor task.

Spark's readers repair or skip malformed input and reformat numbers. A landed file must either load
exactly as written or be rejected entirely, so it is decoded strictly here. Records are yielded in
bounded chunks, each an Arrow array of maps from column name to string value. If a file is rejected
after some chunks have been yielded, those chunks must be discarded.
"""

import csv
import io
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from cupel.sources import exact_json

# Maps file extensions to file formats.
FORMATS = {
    "csv": "csv",
    "json": "json",
    "jsonl": "jsonl",
    "ndjson": "jsonl",
    "parquet": "parquet",
}
DELIMITERS = ",;\t|"
UNREADABLE = (
    ValueError,
    OSError,
    OverflowError,
    RecursionError,
    csv.Error,
    pa.ArrowException,
)

RECORD = pa.map_(pa.string(), pa.string())
RECORDS_PER_CHUNK = 5000


class FileSpec(NamedTuple):
    """The file format and columns that a contract expects."""

    file_format: str
    encoding: str = "utf-8"
    delimiter: str = ","
    required: Sequence[str] = ()
    # The only columns that a file may have; None allows any.
    allowed: Sequence[str] | None = None
    # If true, text after a closing quote, as in `"Mouse" XL`, is an error, not part of the field.
    strict_quotes: bool = False


class FileRejectedError(Exception):
    """Raised when a file violates `rule` and must be quarantined."""

    def __init__(self, rule: str, details: str):
        super().__init__(details)
        self.rule = rule


def detect_format(file_name: str) -> str | None:
    _, dot, extension = file_name.rpartition(".")
    return FORMATS.get(extension.lower()) if dot else None


def decode_file(file_name: str, content: bytes) -> Iterator[pa.MapArray]:
    """Yield the records of a file in any supported format."""
    file_format = detect_format(file_name)
    if file_format is None:
        raise FileRejectedError("unsupported_format", f"no reader for {file_name}")
    try:
        yield from _decode_chunks(content, FileSpec(file_format, strict_quotes=True))
    except UNREADABLE as error:
        raise FileRejectedError("unreadable", str(error)) from error


def decode_and_validate(
    file_name: str, content: bytes, shape: FileSpec
) -> Iterator[pa.MapArray]:
    """Decode like `decode_file`, but reject the file at its first violation of the `shape` spec."""
    if detect_format(file_name) != shape.file_format:
        raise FileRejectedError("extension", f"expected a {shape.file_format} file")
    seen_columns: dict[str, None] = {}
    try:
        if shape.file_format == "csv":
            _check_header(_read_csv_header(content, shape), shape)
        for chunk in _decode_chunks(content, shape):
            seen_columns |= dict.fromkeys(chunk.keys.unique().to_pylist())
            yield chunk
    except UnicodeDecodeError as error:
        raise FileRejectedError("encoding", str(error)) from error
    except UNREADABLE as error:
        raise FileRejectedError("post_contract_load_error", str(error)) from error
    if shape.file_format != "csv":
        _check_header(seen_columns, shape)


def _read_csv_header(content: bytes, shape: FileSpec) -> list[str]:
    """Validate the whole file's encoding and the delimiter, then parse the header leniently."""
    lines = _iter_lines(content, shape)
    first_line = next(lines)
    for _ in lines:
        pass
    detected = max(shape.delimiter + DELIMITERS, key=first_line.count)
    if detected != shape.delimiter:
        raise FileRejectedError(
            "delimiter", f"expected {shape.delimiter!r}, found {detected!r}"
        )
    return next(_read_csv_rows(content, shape._replace(strict_quotes=False)), [])


def _check_header(header: Iterable[str], shape: FileSpec) -> None:
    names = [name.strip(" ") for name in header]
    if missing := [name for name in shape.required if name not in names]:
        raise FileRejectedError("required_columns", ",".join(missing))
    if shape.allowed is not None and (
        extra := [n for n in names if n not in shape.allowed]
    ):
        raise FileRejectedError("new_columns", ",".join(extra))


def _normalize_column_names(header: Iterable[str]) -> list[str]:
    """Trim column names, replace spaces with underscores and add a numeric suffix to duplicates."""
    suffix_by_name: dict[str, int] = {}
    for raw_name in header:
        name = base = raw_name.strip(" ").replace(" ", "_")
        while name in suffix_by_name:
            suffix_by_name[base] += 1
            name = f"{base}.{suffix_by_name[base]}"
        suffix_by_name[name] = 0
    return list(suffix_by_name)


def _iter_lines(content: bytes, shape: FileSpec, newline: str = "") -> Iterator[str]:
    stream = io.TextIOWrapper(io.BytesIO(content), shape.encoding, newline=newline)
    return chain([stream.readline().removeprefix("\N{BYTE ORDER MARK}")], stream)


def _chunk_records(records: Iterable) -> Iterator[list]:
    records = iter(records)
    return iter(lambda: list(islice(records, RECORDS_PER_CHUNK)), [])


def _to_map_array(names: list[str], values: pa.Array, count: int) -> pa.MapArray:
    """Build `count` map records from a flat array of values in row-major order."""
    keys = pa.array(names, pa.string()).take(np.tile(np.arange(len(names)), count))
    return pa.MapArray.from_arrays(np.arange(count + 1) * len(names), keys, values)


def _decode_chunks(content: bytes, shape: FileSpec) -> Iterator[pa.MapArray]:
    if shape.file_format == "parquet":
        return _decode_parquet_chunks(content)
    if not any(line.strip("\r\n") for line in _iter_lines(content, shape)):
        raise ValueError("the file is empty")
    return (_decode_csv_chunks if shape.file_format == "csv" else _decode_json_chunks)(
        content, shape
    )


def _read_csv_rows(content: bytes, shape: FileSpec) -> Iterator[list[str]]:
    csv.field_size_limit(max(len(content) + 2, csv.field_size_limit()))
    # Append a blank sentinel line, which parses as an empty row unless a quote is unclosed.
    lines = chain(_iter_lines(content, shape), ["\n"])
    for row in csv.reader(lines, delimiter=shape.delimiter, strict=shape.strict_quotes):
        if row:
            yield row
    if row:
        raise ValueError("a quote is open at the end of data")


def _decode_csv_chunks(content: bytes, shape: FileSpec) -> Iterator[pa.MapArray]:
    rows = _read_csv_rows(content, shape)
    names = _normalize_column_names(next(rows))
    for chunk in _chunk_records(rows):
        if max(map(len, chunk)) > len(names):
            raise ValueError("a record is longer than the header")
        records = pa.array(chunk, pa.list_(pa.string()))
        values = pc.list_slice(
            records, 0, len(names), return_fixed_size_list=True
        ).flatten()
        yield _to_map_array(
            names, pc.if_else(pc.equal(values, ""), None, values), len(chunk)
        )


def _decode_json_chunks(content: bytes, shape: FileSpec) -> Iterator[pa.MapArray]:
    if shape.file_format == "jsonl":
        decode = exact_json.make_decoder().decode
        lines = _iter_lines(content, shape, newline="\n")
        objects = (decode(line) for line in lines if line.strip(" \t\r\n"))
    else:
        text = content.decode(shape.encoding).removeprefix("\N{BYTE ORDER MARK}")
        objects = exact_json.iter_elements(text, "data")
    for chunk in _chunk_records(objects):
        if not all(isinstance(item, dict) for item in chunk):
            raise ValueError("expected a list of objects")
        names = {keys: _normalize_column_names(keys) for keys in set(map(tuple, chunk))}
        entries = [
            zip(names[tuple(item)], map(exact_json.as_text, item.values()))
            for item in chunk
        ]
        yield pa.array(list(map(list, entries)), RECORD)


def _parquet_column_to_string(column: pa.Array) -> pa.Array:
    """Convert a column to strings, casting in Arrow where its formatting matches Python's.

    Arrow formats floats, times and nested values differently, so those are converted in Python.
    """
    type_checks = (
        pa.types.is_string,
        pa.types.is_integer,
        pa.types.is_boolean,
        pa.types.is_date32,
    )
    if any(is_castable(column.type) for is_castable in type_checks):
        column.validate(full=True)
        return column.cast(pa.string())
    return pa.array(map(exact_json.as_text, column.to_pylist()), pa.string())


def _decode_parquet_chunks(content: bytes) -> Iterator[pa.MapArray]:
    file = pq.ParquetFile(pa.BufferReader(content))
    names = _normalize_column_names(file.schema_arrow.names)
    for batch in file.iter_batches(RECORDS_PER_CHUNK, use_threads=False):
        values = pa.concat_arrays(list(map(_parquet_column_to_string, batch.columns)))
        row_major_indices = (
            np.arange(len(values)).reshape(len(names), batch.num_rows).T.ravel()
        )
        yield _to_map_array(names, values.take(row_major_indices), batch.num_rows)
