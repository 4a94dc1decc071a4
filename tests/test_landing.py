"""Tests for landing file ingestion. All files built here, including corrupt ones, are synthetic."""

import csv
import hashlib
import io
import json
import re
import tracemalloc
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cupel import Warehouse, cli
from cupel.plans.landing import jobs, queries, reports
from cupel.plans.landing.jobs import GENERIC_LANDING, SALES_LANDING
from cupel.plans.landing.queries import SALE_COLUMNS
from cupel.sources.decoders import (
    RECORDS_PER_CHUNK,
    FileRejectedError,
    FileSpec,
    decode_file,
    decode_and_validate,
)
from cupel.sources.files import read_landing_folder
from cupel.sources.landing import LandingDataset
from cupel.sources.raw import read_raw
from tests.helpers import assert_tables_match, assert_rows, snapshot_tables

FIRST, SECOND = date(2025, 1, 1), date(2025, 1, 4)
REQUIRED = ["venta_id", "producto", "precio", "fecha"]
HEADER = b"venta_id,producto,precio,fecha\n"


def landed(spark, *files):
    rows = [(file_id, *file) for file_id, file in enumerate(files)]
    return spark.createDataFrame(
        rows, "file_id bigint, file_name string, ds date, content binary"
    )


def to_columns_and_rows(chunks) -> tuple[list[str], list[list]]:
    """Convert decoded chunks to column names and rows, filling missing values with None."""
    records = [dict(record) for chunk in chunks for record in chunk.to_pylist()]
    columns = list(dict.fromkeys(name for record in records for name in record))
    return columns, [list(map(record.get, columns)) for record in records]


def parquet_bytes(**columns) -> bytes:
    sink = io.BytesIO()
    pq.write_table(pa.table(columns), sink)
    return sink.getvalue()


@pytest.mark.parametrize(
    "name, content, columns, records",
    [
        (
            "a.CSV",
            b'\xef\xbb\xbf\r\n a b ,c\r\n\r\n 1,"x\r\n""y"""\r\n',
            ["a_b", "c"],
            [[" 1", 'x\r\n"y"']],
        ),
        (
            "a.csv",
            b'a,b\n24" tv,""\nshort',
            ["a", "b"],
            [['24" tv', None], ["short", None]],
        ),
        ("a.csv", b"a,a, a\n1,2,3", ["a", "a.1", "a.2"], [["1", "2", "3"]]),
        ("a.csv", b"a\n" + b"x" * 200_000, ["a"], [["x" * 200_000]]),
        (
            "a.json",
            b'[{"a": 1.50, "b": ""}, {"a": null}]',
            ["a", "b"],
            [["1.50", ""], [None, None]],
        ),
        (
            "a.json",
            b'{"data": [{"a": {"m": "\\u00f3", "n": [1e3, true]}}]}',
            ["a"],
            [['{"m":"ó","n":[1e3,true]}']],
        ),
        ("a.json", b'[{"a b": 1}, {"a_b": 2}]', ["a_b"], [["1"], ["2"]]),
        ("a.json", b'[{"a b": 1, "a_b": 2}]', ["a_b", "a_b.1"], [["1", "2"]]),
        ("a.json", b"[]", [], []),
        (
            "a.json",
            b' {"data": 1, "x": "data" ,"data" : [ {"a": "]"} ], "y": []}',
            ["a"],
            [["]"]],
        ),
        (
            "a.ndjson",
            b'{"a": false}\r\n\n{"a": "x\xe2\x80\xa8y"}',
            ["a"],
            [["false"], ["x\N{LINE SEPARATOR}y"]],
        ),
        ("a.parquet", parquet_bytes(a=[1, None]), ["a"], [["1"], [None]]),
        (
            "b.parquet",
            parquet_bytes(a=[5.0, 0.1], b=[True, None], c=[FIRST, None], d=[["é"], []]),
            ["a", "b", "c", "d"],
            [["5.0", "true", "2025-01-01", '["é"]'], ["0.1", None, None, "[]"]],
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_decode_preserves_raw_values(name, content, columns, records):
    assert to_columns_and_rows(decode_file(name, content)) == (columns, records)


@pytest.mark.parametrize(
    "name, content",
    [
        ("a.txt", b"a\n1"),
        ("csv", b"a\n1"),
        ("a.csv", b""),
        ("a.csv", b"a\n\xf1"),
        ("a.csv", b"a\n1\n2,3"),
        ("a.csv", b'a\n1\n"open'),
        ("a.json", b'{"rows": []}'),
        ("a.json", b'[{"a": 1}, 2]'),
        ("a.json", b'[{"a": NaN}]'),
        ("a.json", b'[{"a": 1} {"a": 2}]'),
        ("a.json", b'{"data": [{"a": 1}]} junk'),
        ("a.json", b'[{"a": "\\ud800"}]'),
        ("a.json", b"[" * 100_000),
        ("a.jsonl", b'{"a": 1}\n{"a": '),
        ("a.parquet", parquet_bytes(a=[1])[:-9]),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_any_decode_error_rejects_entire_file(name, content):
    with pytest.raises(FileRejectedError):
        to_columns_and_rows(decode_file(name, content))


@pytest.mark.parametrize(
    "name, content, rule, details",
    [
        ("v.json", b"\xff;", "extension", "csv"),
        ("v.csv", b"a;b\n\xf1", "encoding", "utf-8"),
        ("v.csv", b"a|b|c,d\n", "delimiter", r"'\|'"),
        (
            "v.csv",
            b"venta id;x,Producto, precio \n1,2,3,4",
            "required_columns",
            "^venta_id,producto,fecha$",
        ),
        ("v.csv", b"", "required_columns", "^venta_id,producto,precio,fecha$"),
        ("v.csv", HEADER + b"1,2,3,4,5", "post_contract_load_error", "longer"),
        ("v.csv", HEADER + b'1,"2', "post_contract_load_error", "end of data"),
    ],
)
def test_validation_reports_first_failed_rule(name, content, rule, details):
    with pytest.raises(FileRejectedError, match=details) as exc_info:
        to_columns_and_rows(
            decode_and_validate(name, content, FileSpec("csv", required=REQUIRED))
        )
    assert exc_info.value.rule == rule


def test_file_spec_controls_encoding_delimiter_and_allowed_columns():
    spec = FileSpec("csv", "latin-1", ";", ["a"], allowed=["a", "b"])
    decoded = to_columns_and_rows(decode_and_validate("v.csv", b"a;b\n\xf1;1,5", spec))
    assert decoded == (["a", "b"], [["ñ", "1,5"]])
    with pytest.raises(FileRejectedError, match="c"):
        to_columns_and_rows(decode_and_validate("v.csv", b"a;c\n1;2", spec))


def test_text_after_closing_quote_passes_validation():
    decoded = to_columns_and_rows(
        decode_and_validate("v.csv", b'a,b\n"Mouse" XL,1', FileSpec("csv"))
    )
    assert decoded == (["a", "b"], [["Mouse XL", "1"]])


@pytest.mark.parametrize(
    "name, line", [("a.csv", b"123,text\n"), ("a.jsonl", b'{"a": "text"}\n')]
)
def test_peak_memory_does_not_grow_with_file_size(name, line):
    def measure_peak_memory(num_chunks):
        content = line * (num_chunks * RECORDS_PER_CHUNK)
        tracemalloc.start()
        assert sum(1 for _ in decode_file(name, content)) == num_chunks
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak_bytes

    assert measure_peak_memory(4) * 1.2 > measure_peak_memory(20)


def test_json_document_is_parsed_incrementally():
    records = b",".join(
        [b'{"name": "some text", "price": 12.50}'] * (20 * RECORDS_PER_CHUNK)
    )
    content = b'{"data": [' + records + b"]}"
    tracemalloc.start()
    assert sum(1 for _ in decode_file("a.json", content)) == 20
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 4 * len(content)


def test_wide_file_loads_alongside_regular_file(spark, warehouse):
    wide_json = json.dumps([{f"k{i}": i for i in range(5000)}]).encode()
    GENERIC_LANDING.load(
        warehouse,
        landed(spark, ("a.csv", FIRST, b"a\n1"), ("b.json", FIRST, wide_json)),
    )
    stored_df = GENERIC_LANDING.records(warehouse, ["a", "k4999"]).select("a", "k4999")
    assert_rows(stored_df, [("1", None), (None, "4999")])


@pytest.mark.parametrize("later_first", [False, True])
def test_deduplicates_files_by_content_keeping_latest_name(
    spark, warehouse, later_first
):
    content = b"a\n1\n1"
    batches = [
        [("z.csv", FIRST, content)],
        [("b.csv", SECOND, content), ("c.txt", SECOND, content)],
    ]
    for files in [*(reversed(batches) if later_first else batches), batches[0]]:
        GENERIC_LANDING.load(warehouse, landed(spark, *files))
    stored_df = GENERIC_LANDING.records(warehouse, ["a"]).select(
        "ds", "source_file", "a"
    )
    assert_rows(stored_df, [(SECOND, "b.csv", "1")] * 2)
    manifest_df = warehouse.read(GENERIC_LANDING.quarantine).select("file_name", "rule")
    assert_rows(manifest_df, [("c.txt", "unsupported_format")])


def test_supports_arbitrary_column_names(spark, warehouse):
    columns = ["total", "Total", "ds", "a.b", "`", "", "x;y=z"]
    GENERIC_LANDING.load(warehouse, landed(spark, ("old.csv", FIRST, b"Total\nold")))
    text = f"{','.join(columns)}\n1,2,3,4,5,6,7"
    GENERIC_LANDING.load(warehouse, landed(spark, ("new.csv", SECOND, text.encode())))
    report_df = reports.column_history(
        *map(warehouse.read, (GENERIC_LANDING.ledger, GENERIC_LANDING.bronze))
    )
    new_column_stats = [(name, SECOND, 1, 1, 1) for name in columns if name != "Total"]
    assert_rows(report_df, [("Total", FIRST, 2, 2, 0), *new_column_stats])
    totals_df = GENERIC_LANDING.records(warehouse, ["total"]).select("ds", "total")
    assert_rows(totals_df, [(FIRST, None), (SECOND, "1")])


def test_multi_chunk_file_loads_all_records(spark, warehouse):
    count = 2 * RECORDS_PER_CHUNK + 1
    content = "\n".join(["n", *map(str, range(count))]).encode()
    GENERIC_LANDING.load(warehouse, landed(spark, ("long.csv", FIRST, content)))
    counts_df = GENERIC_LANDING.records(warehouse, ["n"]).agg(
        F.count("n"), F.count_distinct("n")
    )
    assert_rows(counts_df, [(count, count)])
    assert_rows(warehouse.read(GENERIC_LANDING.ledger).select("records"), [(count,)])


def test_folder_load_leaves_source_files_in_place(spark, warehouse, tmp_path):
    folder = tmp_path / "landing" / f"ds={SECOND}"
    folder.mkdir(parents=True)
    files = {
        "VENTAS caja 100%.csv": HEADER + b"1,TV,500,2025-01-03\n",
        "ventas_modern.json": b'[{"venta_id": 2}]',
        "ventas_vacio.csv": b"",
        "devoluciones.csv": b"other\n1",
    }
    for name, content in files.items():
        (folder / name).write_bytes(content)
    SALES_LANDING.load(warehouse, read_landing_folder(spark, str(folder.parent)))
    validation_df = reports.file_validation_results(
        warehouse.read(SALES_LANDING.ledger)
    )
    assert_rows(
        validation_df.select("file_name", "ds", "rule", "records", "loaded"),
        [
            ("VENTAS caja 100%.csv", SECOND, None, 1, True),
            ("ventas_modern.json", SECOND, "extension", None, False),
            ("ventas_vacio.csv", SECOND, "required_columns", None, False),
        ],
    )
    assert {path.name for path in folder.iterdir()} == set(files)


def test_incremental_folder_loads_reconcile(spark, warehouse, tmp_path, capsys):
    folder = tmp_path / "landing + more"

    def write_and_ingest(files, *cli_args):
        for name, content in files.items():
            (folder / name).parent.mkdir(parents=True, exist_ok=True)
            (folder / name).write_bytes(content)
        cli.main(["land", str(folder), "--warehouse", warehouse.root, *cli_args])

    sales = HEADER + b"1,TV,500,2025-01-03\n2,PC,9,2025-01-03\n"
    prefix_args = ("--prefix", "ventas")
    first_batch = {
        "a/Ventas.csv": sales,
        "b/Ventas.csv": sales,
        "ventas 0.csv": b"",
        "other.csv": sales,
    }
    write_and_ingest(
        {f"ds={FIRST}/{name}": first_batch[name] for name in first_batch},
        "--dataset",
        "any",
        *prefix_args,
    )
    for files in ({f"ds={SECOND}/ventas.csv": sales}, {}):
        write_and_ingest(files, "--dataset", "any", *prefix_args)
    reconciliation_df = jobs.reconcile_folder(
        warehouse, LandingDataset("any", prefix="ventas"), str(folder)
    )
    assert_rows(
        reconciliation_df, [(FIRST, 4, 1, 1, 1, 1, 2, 0), (SECOND, 1, 0, 0, 0, 1, 2, 2)]
    )
    assert "rows_kept" in capsys.readouterr().out

    write_and_ingest({}, "--sales")
    assert_rows(
        warehouse.read(jobs.LANDED_SALES.facts).select("monto_total"), [(500,), (9,)]
    )


def test_rerun_recovers_from_failure_before_ledger_write(
    spark, warehouse, small_dir, monkeypatch
):
    files_df = read_raw(spark, small_dir, "landing_files")
    full_load_warehouse = Warehouse.scratch(spark)
    jobs.run(full_load_warehouse, files_df)

    jobs.run(warehouse, files_df.filter("file_id > 500"))
    original_append = Warehouse.append

    def fail_on_ledger_append(self, table, df, **options):
        if table == SALES_LANDING.ledger:
            raise InterruptedError
        return original_append(self, table, df, **options)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "append", fail_on_ledger_append)
        jobs.run(warehouse, files_df)
    jobs.run(warehouse, files_df)
    assert_tables_match(warehouse, snapshot_tables(full_load_warehouse))


def _reference_decode(name: str, content: bytes) -> list[dict]:
    extension = name.lower().rpartition(".")[2]
    if extension == "parquet":
        return pq.read_table(io.BytesIO(content)).to_pylist()
    text = content.decode("utf-8-sig")
    parse_json = json.JSONDecoder(parse_float=str).decode
    if extension == "csv" and text:
        records = list(csv.DictReader(io.StringIO(text, newline=""), strict=True))
        assert not any(None in record for record in records)
        return [
            {key: value or None for key, value in record.items()} for record in records
        ]
    if extension == "json":
        return parse_json(text) if text.startswith("[") else parse_json(text)["data"]
    assert extension in ("jsonl", "ndjson") and text
    return [parse_json(line) for line in text.splitlines() if line]


@pytest.fixture(scope="module")
def plain_files(source_dir) -> list[dict]:
    """Decode landing files without Spark, in precedence order; `records` is None if unreadable."""
    files = pq.read_table(f"{source_dir}/landing_files.parquet").to_pylist()
    for file in files:
        file["hash"] = hashlib.sha256(file["content"]).hexdigest()
        try:
            file["records"] = [
                {
                    key.strip().replace(" ", "_"): None if value is None else str(value)
                    for key, value in record.items()
                }
                for record in _reference_decode(file["file_name"], file["content"])
            ]
        except (AssertionError, KeyError, ValueError, csv.Error):
            file["records"] = None
    return sorted(
        files, key=lambda file: (file["ds"], file["file_name"], file["file_id"])
    )


def _deduplicate_files(files) -> list[dict]:
    return list(
        {file["hash"]: file for file in files if file["records"] is not None}.values()
    )


def _reference_validate(file: dict) -> tuple[str | None, str | None]:
    text = file["content"].decode("utf-8-sig", "replace")
    header = text.split("\n")[0].rstrip("\r")
    missing_columns = [
        name for name in REQUIRED if name not in map(str.strip, header.split(","))
    ]
    checks = {
        "extension": not file["file_name"].lower().endswith(".csv"),
        "encoding": "\N{REPLACEMENT CHARACTER}" in text,
        "delimiter": max(map(header.count, ";\t|")) > header.count(","),
        "required_columns": missing_columns,
        "post_contract_load_error": file["records"] is None,
    }
    failed_rule = next((rule for rule, failed in checks.items() if failed), None)
    return failed_rule, (
        ",".join(missing_columns) if failed_rule == "required_columns" else None
    )


def _select_sales_files(files) -> tuple[list[dict], list[dict]]:
    sales_files = [
        file for file in files if file["file_name"].lower().startswith("ventas")
    ]
    return sales_files, _deduplicate_files(
        file for file in sales_files if _reference_validate(file)[0] is None
    )


def test_loaded_records(spark, source_dir, plain_files):
    expected = [
        (file["ds"], file["file_name"], file["hash"])
        + (file["file_name"].lower().rpartition(".")[2].replace("ndjson", "jsonl"),)
        + tuple(map(record.get, SALE_COLUMNS))
        for file in _deduplicate_files(plain_files)
        for record in file["records"]
    ]
    assert_rows(queries.landing_multiformat_ingest(spark, source_dir), expected)


def test_quarantine_manifest(spark, source_dir, plain_files):
    manifest_df = queries.landing_quarantine_manifest(spark, source_dir).dropna()
    expected = [
        (file["file_id"], file["hash"])
        for file in plain_files
        if file["records"] is None
    ]
    assert_rows(manifest_df.select("file_id", "file_hash"), expected)


def test_daily_checks(spark, source_dir, plain_files):
    expected = []
    for day in {file["ds"] for file in plain_files}:
        hash_counts = Counter(file["hash"] for file in plain_files if file["ds"] == day)
        rows = [
            row
            for file in _deduplicate_files(plain_files)
            if file["ds"] == day
            for row in file["records"]
        ]
        prices = [_reference_parse_number(row.get("precio")) or 0 for row in rows]
        non_empty_counts = [
            sum(bool(row.get(name)) for row in rows)
            for name in ("venta_id", "producto")
        ]
        duplicate_hash_count = sum(count > 1 for count in hash_counts.values())
        expected.append(
            (
                day,
                hash_counts.total(),
                duplicate_hash_count,
                len(rows),
                *non_empty_counts,
                sum(p < 0 for p in prices),
            )
        )
    assert_rows(queries.landing_bronze_checks(spark, source_dir), expected)


def test_column_history(spark, source_dir, plain_files):
    records = [
        record for file in _deduplicate_files(plain_files) for record in file["records"]
    ]
    seen_dates = defaultdict(list)
    for file in _deduplicate_files(plain_files):
        for name in {name for record in file["records"] for name in record}:
            seen_dates[name].append(file["ds"])
    non_null_counts = {
        name: sum(record.get(name) is not None for record in records)
        for name in seen_dates
    }
    expected = [
        (
            c,
            min(seen_dates[c]),
            len(seen_dates[c]),
            non_null_counts[c],
            len(records) - non_null_counts[c],
        )
        for c in seen_dates
    ]
    assert_rows(queries.landing_schema_evolution(spark, source_dir), expected)


def test_file_validation_results(spark, source_dir, plain_files):
    sales_files, loaded_files = _select_sales_files(plain_files)
    expected = []
    for file in sales_files:
        failed_rule, missing_columns = _reference_validate(file)
        metadata = (file["file_id"], file["file_name"], file["ds"], file["hash"])
        record_count = None if failed_rule else len(file["records"])
        expected.append(
            (
                *metadata,
                failed_rule is None,
                failed_rule,
                missing_columns,
                record_count,
                file in loaded_files,
            )
        )
    assert_rows(queries.landing_contract_ingest(spark, source_dir), expected)


def _reference_parse_number(text: str | None) -> Decimal | None:
    return (
        Decimal(text)
        if re.fullmatch(r" *-?\d{1,9}(\.\d{1,4})? *", text or "")
        else None
    )


def _reference_parse_sale(record: dict) -> tuple | None:
    fields = {name: (record.get(name) or "").strip(" ") for name in SALE_COLUMNS}
    price = _reference_parse_number(fields["precio"])
    quantity = _reference_parse_number(fields["cantidad"] or "1")
    try:
        sale_date = date.fromisoformat(fields["fecha"])
        has_valid_numbers = (
            int(fields["venta_id"]) > 0
            and price > 0
            and quantity >= 1
            and quantity % 1 == 0
        )
    except (TypeError, ValueError):
        return None
    email_match = re.fullmatch(
        r"([^ @]+@[^ @.]+(\.[^ @.]+)+)?", fields["cliente_email"]
    )
    if has_valid_numbers and email_match and len(fields["producto"]) >= 2:
        return (
            (sale_date.year, sale_date.month, fields["producto"].title()),
            int(quantity),
            price * quantity,
        )
    return None


def test_monthly_sales_from_files(spark, source_dir, plain_files):
    records = [
        record
        for file in _select_sales_files(plain_files)[1]
        for record in file["records"]
    ]
    groups = defaultdict(list)
    for key, *measures in filter(None, map(_reference_parse_sale, records)):
        groups[key].append(measures)
    products = sorted({key[2] for key in groups})
    expected = [
        (*key, products.index(key[2]) + 1, len(sales), *map(sum, zip(*sales)))
        for key, sales in groups.items()
    ]
    assert_rows(queries.landing_to_gold_run(spark, source_dir), expected)
