"""Tests for sales and customer pipelines on small tables. All personal data is fictional."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cupel import Warehouse
from cupel.contracts import ContractViolation
from cupel.operators.metrics import evaluate_metrics
from cupel.plans.customers import dimensions, features
from cupel.plans.customers import jobs as customer_jobs
from cupel.plans.metrics.definitions import METRICS
from cupel.plans.sales import gold, jobs, reports, silver
from cupel.plans.sales.jobs import POS_SALES
from cupel.sources.raw import SCHEMAS, read_raw
from cupel.sources.synthetic import generate_synthetic_sales
from tests.helpers import (
    assert_tables_match,
    assert_rows,
    changed_partitions,
    snapshot_tables,
    list_data_files,
)

VALID_SALE = {
    "venta_id": 1,
    "cliente_id": 7,
    "producto": "Mouse",
    "sucursal": "Norte",
    "precio": "25.00",
    "cantidad": "2",
    "fecha": "2024-01-15",
    "ingested_at": datetime(2024, 4, 1, 3),
}


@pytest.fixture
def sales(spark):
    """Return a factory that builds raw sales from per-row overrides of `VALID_SALE`."""
    return lambda *overrides: spark.createDataFrame(
        [VALID_SALE | override for override in overrides], SCHEMAS["ventas_raw"]
    )


@pytest.fixture
def records(spark):
    """Return a factory for one customer's records, given as `(change_id, day of January, city)`."""
    return lambda *rows: spark.createDataFrame(
        [
            (n, 7, "Ana", 30, city, city, None, datetime(2024, 1, day))
            for n, day, city in rows
        ],
        SCHEMAS["clientes_raw"],
    )


def test_clean_sales_fills_defaults_and_flags_invalid_values(sales):
    raw_df = sales(
        {"producto": "  lApToP ", "cantidad": " ", "fecha": "15/01/2024"},
        {
            "producto": None,
            "precio": "12,50",
            "cantidad": "dos",
            "cliente_email": " A@B.C ",
        },
    )
    day = date(2024, 1, 15)
    assert_rows(
        silver.clean_sales(raw_df).drop("venta_id", "cliente_id"),
        [
            ("Laptop", Decimal(25), 1, day, "", True, True, True),
            ("Desconocido", None, None, day, "a@b.c", False, True, False),
        ],
    )


def test_quarantine_preserves_raw_values_and_all_rejection_reasons(warehouse, sales):
    raw_df = sales(
        {"cantidad": None},
        {"cantidad": None},
        {"venta_id": 4, "cliente_email": "no-es-email"},
        {"venta_id": 6, "producto": " ", "precio": "-50", "fecha": "15/01/2024"},
        {"venta_id": 0, "precio": None, "cantidad": "1.5"},
    )
    counts = jobs.validate(warehouse, raw_df)
    assert (counts, counts.success_pct) == ((2, 3), 40)
    assert_rows(
        warehouse.read(POS_SALES.quarantine).select(
            "precio", "reasons", "broken_rules"
        ),
        [
            ("25.00", "cliente_email", ["cliente_email_email"]),
            (
                "-50",
                "producto,precio,fecha",
                ["producto_min_length", "precio_gt", "fecha_not_null"],
            ),
            (
                None,
                "venta_id,precio,cantidad",
                ["venta_id_gt", "precio_not_null", "cantidad_not_null"],
            ),
        ],
    )
    assert jobs.validate(warehouse, sales({})) == (1, 0)
    assert_rows(warehouse.read(POS_SALES.quarantine), [])


def test_batch_missing_required_column_writes_nothing(warehouse, sales):
    with pytest.raises(ContractViolation, match="precio"):
        jobs.validate(warehouse, sales({}).drop("precio"))
    assert warehouse.tables() == []


def test_fact_ids_order_nulls_last_and_preserve_duplicates(warehouse, sales):
    edge_cases = [
        {"fecha": None, "precio": "-0.0025"},
        {"sucursal": " ñu ", "cantidad": "x"},
        {"sucursal": " "},
        {"precio": None},
    ]
    jobs.build_branch_star(warehouse, sales(*edge_cases, *[{}] * 40))
    duplicates = [(fact_id, 1, Decimal(50)) for fact_id in range(2, 42)]
    assert_rows(
        warehouse.read(jobs.BRANCH_FACT).select(
            "fact_id", "sucursal_id", "monto_final"
        ),
        [(1, 1, Decimal(0)), *duplicates, (42, 2, None), (43, 1, Decimal("-0.01"))],
    )


def test_calendar_has_no_gaps_and_flags_one_off_holidays(sales):
    accepted_df = silver.accepted_sales(
        sales({"fecha": "2023-12-31"}, {"fecha": "2024-01-03"})
    )
    calendar_df = gold.build_calendar_dimension(accepted_df, ["01-01", "2024-01-02"])
    assert_rows(
        calendar_df.select("fecha_id", "es_feriado", "ventas"),
        [
            (20231231, False, 1),
            (20240101, True, 0),
            (20240102, True, 0),
            (20240103, False, 1),
        ],
    )


def test_segment_upper_bounds_are_inclusive(sales):
    prices = ["100", "100.0001", "1000", "1000.0001"]
    raw_df = sales(
        *[{"cliente_id": n, "precio": p, "cantidad": "1"} for n, p in enumerate(prices)]
    )
    segments_df = features.build_value_segments(
        silver.accepted_sales(raw_df), silver.get_last_load_date(raw_df)
    )
    expected = enumerate(["Bronze", "Silver", "Silver", "Gold"])
    assert_rows(segments_df.select("cliente_id", "segmento_valor"), expected)


def test_customer_features_handle_missing_and_unparseable_values(sales):
    invalid_sale = {
        "cliente_id": 8,
        "producto": " ",
        "sucursal": None,
        "cantidad": "x",
        "fecha": "x",
    }
    raw_df = sales(
        invalid_sale, {"producto": "b"}, {"producto": "a"}, {"cliente_id": None}
    )
    features_df = features.build_modelling_features(
        silver.branch_sales(raw_df), silver.get_last_load_date(raw_df)
    )
    day = date(2024, 1, 15)
    assert_rows(
        features_df,
        [
            (
                7,
                2,
                100.0,
                50.0,
                50.0,
                50.0,
                4,
                2.0,
                day,
                day,
                0,
                77,
                2,
                1,
                "A",
                "NORTE",
                0,
                0,
            ),
            (8, 1, *[None] * 10, 0, 0, None, None, 0, 0),
        ],
    )


def test_late_record_creates_version_for_previously_unchanged_record(
    warehouse, records
):
    for batch_df in (
        records((1, 1, "A"), (2, 20, " A ")),
        records((3, 10, "B")),
        records((0, 10, "C")),
    ):
        change_log = customer_jobs.update_change_log(warehouse, batch_df)
        customer_jobs.merge_versions(warehouse, change_log)
        customer_jobs.merge_current(warehouse, change_log)
    versions_df = warehouse.read(customer_jobs.VERSIONS)
    assert_rows(
        versions_df.select(
            "version", "ciudad", F.day("fecha_inicio"), F.day("fecha_fin")
        ),
        [(1, "A", 1, 10), (2, "B", 10, 20), (3, "A", 20, None)],
    )
    current_df = warehouse.read(customer_jobs.CURRENT)
    assert_rows(
        current_df.select("ciudad", "ciudad_anterior", F.day("ciudad_cambiada_at")),
        [("A", "B", 20)],
    )


def test_incremental_customer_history_matches_full_load(spark, warehouse, medium_dir):
    raw_df = read_raw(spark, medium_dir, "clientes_raw")
    full_load_warehouse = Warehouse.scratch(spark)
    batches = [
        raw_df.filter(F.pmod(F.hash("change_id"), F.lit(2)) == index)
        for index in (0, 1)
    ]
    for target, batch_df in [
        (full_load_warehouse, raw_df),
        (warehouse, batches[0]),
        (warehouse, batches[1]),
    ]:
        change_log = customer_jobs.update_change_log(target, batch_df)
        customer_jobs.merge_versions(target, change_log)
        customer_jobs.merge_current(target, change_log)
    assert_tables_match(warehouse, snapshot_tables(full_load_warehouse))


def test_single_record_merge_rewrites_one_bucket(spark, warehouse, records, medium_dir):
    def merge_batch(batch_df):
        change_log = customer_jobs.update_change_log(warehouse, batch_df)
        customer_jobs.merge_versions(warehouse, change_log)
        customer_jobs.merge_current(warehouse, change_log)

    merge_batch(read_raw(spark, medium_dir, "clientes_raw"))
    files_before = {
        table: list_data_files(warehouse, table) for table in warehouse.tables()
    }
    merge_batch(records((10**9, 5, "Elsewhere")))
    assert all(len(files) > 10 for files in files_before.values())
    assert [
        len(changed_partitions(warehouse, *item)) for item in files_before.items()
    ] == [1, 1, 1]


def test_reprocessing_accepts_alternate_date_formats_and_quarantines_duplicates(
    warehouse, sales
):
    next_day_load = {"ingested_at": datetime(2024, 4, 2, 3)}
    raw_df = sales(
        *[{"venta_id": 1}] * 2,
        {"venta_id": 1, "precio": "30"},
        {"venta_id": 1, "precio": "1", "fecha": "15/01/2024"},
        {"venta_id": 2, "precio": "5", "fecha": "2024/01/15"},
        {"venta_id": 2, **next_day_load},
        {"venta_id": 3, "precio": "s/d"},
        {"venta_id": 3, "precio": "4", **next_day_load},
    )
    jobs.load(warehouse, raw_df)
    bronze_files = list_data_files(warehouse, jobs.BRONZE)
    for _ in range(2):
        jobs.reprocess(warehouse, silver.CONTRACT, silver.REVISED_CONTRACT)
    accepted_df, quarantined_df = map(
        warehouse.read, (POS_SALES.accepted, POS_SALES.quarantine)
    )
    assert_rows(
        reports.summarize_reprocessing_impact(accepted_df, quarantined_df),
        [
            (date(2024, 4, 1), 1, 1, 2, 2, 160, 60),
            (date(2024, 4, 2), 1, 0, 1, 0, 58, 8),
        ],
    )
    reasons_df = quarantined_df.select("reasons", "_contract_version")
    assert_rows(reasons_df, [("precio", "2.0"), *[("venta_id", "2.0")] * 4])
    facts_df = warehouse.read(POS_SALES.facts).select("venta_id", "monto_total")
    assert_rows(facts_df, [(1, 50), (2, 10), (3, 8)])
    assert list_data_files(warehouse, jobs.BRONZE) == bronze_files


def test_sale_joins_customer_version_effective_at_start_of_day(sales, records):
    versions_df = dimensions.build_customer_versions(
        dimensions.build_change_log(records((1, 10, "a"), (2, 15, "b")))
    )
    date_overrides = [{"fecha": f"2024-01-{day}"} for day in ("09", "14", "15", "16")]
    revenue_df = dimensions.revenue_by_version(
        silver.accepted_sales(sales(*date_overrides, {"cliente_id": None})), versions_df
    )
    expected = [("SIN DATO", 2, 1), ("A", 1, 1), ("B", 2, 1)]
    assert_rows(revenue_df.select("pais", "ventas", "clientes"), expected)


def test_metrics_aggregate_by_grain_and_dimension(sales):
    raw_df = sales({}, {"fecha": "2024-06-01"}, {"producto": "TV", "cliente_id": None})
    metrics = [METRICS["revenue"], METRICS["customers"]]
    facts = {"sales": silver.accepted_sales(raw_df)}
    assert_rows(
        evaluate_metrics(metrics, facts, ["year"], by=["producto"]).drop(
            "grain", "period_start"
        ),
        [
            ("revenue", "Mouse", 100.0),
            ("revenue", "Tv", 50.0),
            ("customers", "Mouse", 1.0),
            ("customers", "Tv", 0.0),
        ],
    )
    with pytest.raises(ValueError, match="fortnight"):
        evaluate_metrics(metrics, facts, ["fortnight"])


def test_synthetic_sales_are_deterministic_and_include_dirty_records(spark, warehouse):
    raw_df = generate_synthetic_sales(spark)
    assert_rows(raw_df, generate_synthetic_sales(spark))
    assert raw_df.filter(F.col("producto") == F.lower("producto")).count() == 20
    assert jobs.validate(warehouse, raw_df) == (990, 10)
