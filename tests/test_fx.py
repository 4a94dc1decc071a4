"""Tests for the exchange-rate flow on small tables. Rates and malformed payloads are synthetic."""

import hashlib
import json
from datetime import datetime
from decimal import Decimal

import pytest

from cupel import Warehouse
from cupel.plans.fx import bronze, gold, jobs, reports, silver
from cupel.sources.files import to_raw_payloads, read_landing_folder
from cupel.sources.raw import SCHEMAS, read_raw
from tests.helpers import (
    assert_tables_match,
    assert_rows,
    changed_partitions,
    snapshot_tables,
    list_data_files,
)

SECONDS_PER_DAY = 86_400


def payload(timestamp, base="USD", **rates):
    return json.dumps({"timestamp": timestamp, "base": base, "rates": rates})


@pytest.fixture
def responses(spark):
    def make_responses_df(*payloads, first_id=0):
        rows = [
            (n, raw_json, datetime(2025, 1, 1, 0, n))
            for n, raw_json in enumerate(payloads, first_id)
        ]
        return spark.createDataFrame(rows, SCHEMAS["fx_responses"])

    return make_responses_df


@pytest.fixture
def rates(responses):
    return lambda *payloads: silver.rates(
        bronze.deduplicate_payloads(bronze.validate_responses(responses(*payloads)))
    )


def test_ingest_deduplicates_by_canonical_json_and_rejects_invalid_payloads(
    warehouse, responses
):
    canonical = '{"base":"USD","rates":{"A":1,"B":2.0},"timestamp":5}'
    invalid_payloads = {
        '{"base": "USD"': "invalid_json",
        payload(5, base=1): "no_base",
        "[]": "no_base",
        payload("5"): "no_timestamp",
        payload(5.0): "no_timestamp",
        payload(True): "no_timestamp",
        payload(10**10): "no_timestamp",
        '{"base": "USD", "timestamp": 5, "rates": []}': "no_rates",
    }
    for _ in range(2):
        jobs.ingest(
            warehouse, responses(*invalid_payloads, payload(5, B=2.0, A=1), canonical)
        )
    stored_df = warehouse.read(jobs.BRONZE).select(
        "payload_hash", "raw_json", "response_id"
    )
    assert_rows(
        stored_df,
        [
            (
                hashlib.sha256(canonical.encode()).hexdigest(),
                canonical,
                len(invalid_payloads),
            )
        ],
    )
    assert_rows(
        warehouse.read(jobs.REJECTED).drop("ingested_at"),
        enumerate(invalid_payloads.values()),
    )


def test_correction_only_adds_missing_currency_codes(rates):
    initial_rates = {
        " eur": "0.8",
        "EUR": 0.9,
        " ": 1,
        "A": 4e-07,
        "B": 5e-07,
        "C": 1e12,
        "D": None,
        "E": -1,
    }
    rates_df = rates(
        payload(5, " usd", **initial_rates),
        payload(5, EUR=2, D=3),
        payload(6, " ", EUR=1),
    )
    assert_rows(
        rates_df.select("currency_code", "exchange_rate", "response_id"),
        [
            ("EUR", Decimal("0.8"), 0),
            ("B", Decimal("0.000001"), 0),
            ("D", Decimal(3), 1),
        ],
    )


def test_late_arriving_snapshot_updates_next_variation(warehouse, responses):
    def read_eur_facts():
        facts_df = warehouse.read(jobs.FACT).filter("currency_code = 'EUR'")
        return facts_df.select(
            "api_timestamp", "ars_per_currency", "variation_pct_vs_previous"
        )

    on_time_payloads = [
        payload(0, ARS=1000, EUR=0.8),
        payload(SECONDS_PER_DAY, EUR=1),
        payload(5 * SECONDS_PER_DAY, ARS=1100, EUR=0.8),
    ]
    jobs.run(warehouse, responses(*on_time_payloads))
    assert_rows(read_eur_facts(), [(0, 1250, None), (5 * SECONDS_PER_DAY, 1375, 10)])
    jobs.run(
        warehouse,
        responses(payload(3 * SECONDS_PER_DAY, ARS=2200, EUR=0.8), first_id=9),
    )
    assert_rows(
        read_eur_facts(),
        [
            (0, 1250, None),
            (3 * SECONDS_PER_DAY, 2750, 120),
            (5 * SECONDS_PER_DAY, 1375, -50),
        ],
    )


def test_incremental_load_does_not_read_fact_table_or_rewrite_old_partitions(
    spark, warehouse, responses, monkeypatch
):
    payloads = [
        payload(day * SECONDS_PER_DAY, ARS=1000 + day, EUR=0.8) for day in range(3)
    ]
    full_load_warehouse = Warehouse.scratch(spark)
    original_read = Warehouse.read
    jobs.run(full_load_warehouse, responses(*payloads))
    jobs.run(warehouse, responses(*payloads[:2]))
    files_before = {
        table: list_data_files(warehouse, table) for table in (jobs.DIM_TIME, jobs.FACT)
    }

    def guarded_read(self, table, *partitions):
        assert table != jobs.FACT
        return original_read(self, table, *partitions)

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "read", guarded_read)
        jobs.run(warehouse, responses(payloads[2], first_id=2))
    assert all(
        changed_partitions(warehouse, *item) == {"1970-01-03"}
        for item in files_before.items()
    )
    assert_tables_match(warehouse, snapshot_tables(full_load_warehouse))


def test_extreme_rates_become_null_only_on_overflow(rates):
    extreme_payloads = [
        payload(0, ARS=9e11, X=1e-6, Y=4e11),
        payload(1, ARS=9e11, X=1e-6, Y=2e11),
    ]
    facts_df = gold.build_peso_fact(
        gold.join_peso_rates(rates(*extreme_payloads))
    ).filter("api_timestamp = 1")
    assert_rows(
        facts_df.select(
            "currency_code", "ars_per_currency", "variation_pct_vs_previous"
        ),
        [("ARS", 1, 0), ("X", None, 0), ("Y", Decimal("4.5"), 100)],
    )


def test_merge_currencies_is_order_independent(spark, warehouse, small_dir):
    full_load_warehouse = Warehouse.scratch(spark)
    jobs.run(full_load_warehouse, read_raw(spark, small_dir, "fx_responses"))
    rates_df = full_load_warehouse.read(jobs.RATES)
    for predicate in (
        "fecha > '2025-03-28'",
        "fecha <= '2025-03-28'",
        "currency_code = 'EUR'",
    ):
        jobs.merge_currencies(warehouse, rates_df.filter(predicate))
    assert_tables_match(full_load_warehouse, snapshot_tables(warehouse))


def test_adds_lineage_columns_to_legacy_silver_table(warehouse, responses):
    jobs.run(warehouse, responses(payload(0, EUR=1)))
    warehouse.replace(
        jobs.RATES,
        warehouse.read(jobs.RATES).drop("response_id", "source_payload_hash"),
    )
    jobs.run(warehouse, responses(payload(0, EUR=2, GBP=3), first_id=4))
    stored_df = warehouse.read(jobs.RATES).select(
        "currency_code", "exchange_rate", "response_id"
    )
    assert_rows(stored_df, [("EUR", 1, None), ("GBP", 3, 4)])


def test_history_treats_codes_and_search_text_as_literals(rates):
    facts_df = gold.build_peso_fact(
        gold.join_peso_rates(rates(payload(0, ARS=1000, EUR=0.8, GBP=0.7)))
    )
    codes = ["EUR", "EUR", "ARS", "x') OR ('1' = '1"]
    history_df = reports.history(facts_df, codes, {"EUR": "l'Euro %"}, search="'EURO %")
    assert_rows(
        history_df.select("currency_name", "matches"),
        [("l'Euro %", True), ("ARS", False)],
    )


def test_ingests_responses_from_landing_folder(spark, warehouse, tmp_path):
    folder = tmp_path / "answers"
    folder.mkdir()
    (folder / "first.json").write_text(payload(0, ARS=1000, EUR=0.8))
    (folder / "garbled.json").write_bytes(b"\xff")
    payloads_df = to_raw_payloads(
        read_landing_folder(spark, str(folder), pattern="*.json")
    )
    jobs.run(warehouse, payloads_df.withColumnRenamed("payload", "raw_json"))
    assert [warehouse.read(table).count() for table in (jobs.FACT, jobs.REJECTED)] == [
        2,
        1,
    ]
