"""Tests for the market pipeline on small tables. Coins and malformed responses are synthetic."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cupel import Warehouse
from cupel.plans.market import bronze, gold, jobs, reports, silver
from cupel.sources.raw import SCHEMAS, read_raw
from tests.helpers import assert_tables_match, assert_rows, snapshot_tables

COIN = {
    "id": "uno",
    "symbol": "u",
    "name": "Uno",
    "current_price": 2.0,
    "last_updated": "t",
}
FETCHED_AT = datetime(2025, 4, 5, 10, 30, 7, 120)


@pytest.fixture
def answers(spark):
    def build_responses(*bodies, endpoint="markets", status=200):
        payloads = [
            body if isinstance(body, str | None) else json.dumps(body)
            for body in bodies
        ]
        return spark.createDataFrame(
            [
                (response_id, endpoint, status, payload, FETCHED_AT)
                for response_id, payload in enumerate(payloads)
            ],
            SCHEMAS["market_responses"],
        )

    return build_responses


@pytest.fixture
def snapshots(spark):
    """Return a factory for April bronze rows given as `(snapshot_day, ingest_day, overrides)`."""
    columns = [f"{field.name} {field.type}" for field in bronze.CONTRACT.columns]
    schema = ", ".join([*columns, "ingested_at string", "snapshot_ts string"])

    def build_row(snapshot_day, ingest_day, overrides):
        timestamps = {
            "snapshot_ts": f"2025-04-0{snapshot_day} 12:00",
            "ingested_at": f"2025-04-0{ingest_day}T13:00",
        }
        return COIN | timestamps | overrides

    return lambda *specs: spark.createDataFrame(
        [build_row(*spec) for spec in specs], schema
    )


def test_invalid_responses_are_rejected_with_cause(answers):
    coin_without_name = {key: value for key, value in COIN.items() if key != "name"}
    cases = [
        ([coin_without_name, {"name": None}], None),
        ([coin_without_name], "missing_name"),
        ([], "no_coins"),
        ([COIN, None], "not_a_list_of_objects"),
        ([COIN, 3], "not_a_list_of_objects"),
        (COIN, "not_a_list_of_objects"),
        (json.dumps([COIN])[:-1], "not_a_list_of_objects"),
        (None, "not_a_list_of_objects"),
    ]
    validated_df = bronze.validate_responses(answers(*[body for body, _ in cases]))
    assert_rows(
        validated_df.select("response_id", "cause"),
        enumerate(cause for _, cause in cases),
    )
    rejected_df = bronze.validate_responses(answers([COIN], status=None))
    assert_rows(rejected_df.select("cause"), [("status_not_200",)])


def test_ingestion_is_idempotent(warehouse, answers):
    responses_df = answers([COIN, COIN | {"current_price": "NaN", "ath": "1e3"}], [])
    assert [jobs.ingest_markets(warehouse, responses_df) for _ in range(2)] == [
        (1, 2, 2, 1),
        (0, 0, 2, 1),
    ]
    bronze_df = warehouse.read(jobs.BRONZE).select(
        "current_price", "ath", "ingested_at", "snapshot_ts"
    )
    timestamps = ("2025-04-05T10:30:07.000120", "2025-04-05 10:30")
    assert_rows(bronze_df, [(2.0, None, *timestamps), (None, 1000.0, *timestamps)])


def test_history_ingested_in_batches_matches_source(
    spark, warehouse, answers, small_dir
):
    coins_df = read_raw(spark, small_dir, "crypto_markets")
    global_df = read_raw(spark, small_dir, "global_market")
    global_df = global_df.withColumn("ingested_at", F.lit("2025-04-05T00:00:00.000000"))
    for bucket in (0, 1, 1):
        jobs.ingest_markets(
            warehouse, answers(), coins_df.filter(F.crc32("id") % 2 == bucket)
        )
        jobs.ingest_global(
            warehouse, answers(), global_df.filter(F.crc32("snapshot_ts") % 2 == bucket)
        )
    assert_rows(coins_df, warehouse.read(jobs.BRONZE))
    assert_rows(global_df, warehouse.read(jobs.BRONZE_GLOBAL))


def test_global_market_parsing_tolerates_missing_keys(answers):
    payloads = [
        {},
        {"markets": "12", "total_volume": 5, "total_market_cap": {"usd": "7.5"}},
        [],
        None,
    ]
    global_df = bronze.extract_global_rows(
        answers(*[{"data": payload} for payload in payloads], endpoint="global")
    )
    assert_rows(
        global_df.select(
            "response_id", "markets", "total_volume_usd", "total_market_cap_usd"
        ),
        [(0, None, None, None), (1, 12, None, 7.5)],
    )


def test_invalid_reload_does_not_fall_back_to_older_row(snapshots):
    bronze_df = snapshots(
        (1, 1, {}),
        (1, 2, {"symbol": " ", "current_price": float("inf")}),
        (2, 2, {"name": " uno-x2GO d'oro "}),
        (3, 3, {"snapshot_ts": "2025-02-30 12:00"}),
    )
    validated_df = silver.judged_snapshots(
        bronze_df.withColumn("unnamed", F.lit(" kept "))
    )
    assert_rows(
        validated_df.select("name", "unnamed", "reasons"),
        [
            ("Uno", "kept", "symbol,current_price"),
            ("Uno-X2go D'Oro", "kept", None),
            ("Uno", "kept", "ds"),
        ],
    )


def test_backfill_can_empty_partition_and_skips_unaffected_dates(warehouse, snapshots):
    initial_rows = [(1, 1, {}), (2, 2, {}), (3, 3, {"name": None})]
    jobs.load_silver(warehouse, snapshots(*initial_rows))
    unaffected_rows = warehouse.read(jobs.SILVER).filter("ds = '2025-04-02'").collect()
    bronze_df = snapshots(*initial_rows, (1, 9, {"name": None}), (3, 9, {}))
    report_df = jobs.backfill(warehouse, bronze_df, F.col("ingested_at") > "2025-04-09")
    assert_rows(
        report_df.withColumn("ds", F.day("ds")),
        [(1, True, 1, 0, 0, 1, 0), (2, False, 1, 1, 0, 0, 0), (3, True, 0, 1, 1, 0, 0)],
    )
    assert_rows(warehouse.read(jobs.QUARANTINE).select("ds"), [(date(2025, 4, 1),)])
    assert (
        warehouse.read(jobs.SILVER).filter("ds = '2025-04-02'").collect()
        == unaffected_rows
    )


def test_failed_quarantine_write_leaves_snapshot_in_silver(
    warehouse, snapshots, monkeypatch
):
    jobs.load_silver(warehouse, snapshots((1, 1, {})))
    original_write = Warehouse._write

    def fail_on_quarantine_write(self, table, df, mode):
        if table == jobs.QUARANTINE:
            raise InterruptedError
        original_write(self, table, df, mode)

    monkeypatch.setattr(Warehouse, "_write", fail_on_quarantine_write)
    with pytest.raises(InterruptedError):
        jobs.load_silver(warehouse, snapshots((1, 1, {}), (1, 9, {"name": None})))
    assert [
        warehouse.read(table).count() for table in (jobs.SILVER, jobs.QUARANTINE)
    ] == [1, 0]


def test_backfill_is_idempotent_and_matches_full_load(spark, warehouse, medium_dir):
    bronze_df = read_raw(spark, medium_dir, "crypto_markets")
    full_load_warehouse = Warehouse.scratch(spark)
    is_new = F.col("ingested_at") >= "2025-04-03"
    jobs.load_silver(full_load_warehouse, bronze_df)
    jobs.load_silver(warehouse, bronze_df.filter(~is_new))
    jobs.backfill(warehouse, bronze_df, is_new)
    assert (
        jobs.backfill(warehouse, bronze_df, is_new)
        .filter("added + removed + changed > 0")
        .isEmpty()
    )
    assert_tables_match(warehouse, snapshot_tables(full_load_warehouse))


def test_deduplication_tie_keeps_last_record_of_last_response(warehouse, answers):
    response_prices = [[1.0], [2.0, 3.0]]
    jobs.run(
        warehouse,
        answers(
            *[
                [COIN | {"current_price": p} for p in prices]
                for prices in response_prices
            ]
        ),
    )
    assert_rows(
        warehouse.read(jobs.COIN_ABT).select("current_price", "n_snapshots"), [(3.0, 1)]
    )
    alerts_df = (
        jobs.check_table_health(warehouse)
        .filter("estado = 'ALERT'")
        .select("tabla", "filas")
    )
    empty_tables = (jobs.BRONZE_GLOBAL, jobs.QUARANTINE, jobs.GLOBAL_FACT)
    assert_rows(alerts_df, [(table.name, 0) for table in empty_tables])


def test_failed_stage_stops_downstream_stages(warehouse, answers, monkeypatch):
    monkeypatch.setattr(
        silver, "judged_snapshots", lambda df: df.select("no_such_column")
    )
    with pytest.raises(Exception, match="no_such_column"):
        jobs.run(warehouse, answers([COIN]))
    report_df = jobs.check_table_health(warehouse).filter("tabla NOT LIKE 'bronze.%'")
    assert_rows(report_df.select("filas", "estado"), [(None, "ALERT")] * 7)


def test_coin_abt_builds_without_global_market_table(warehouse, snapshots):
    price_changes = [1.99, 2.0, 5.0, -6.0, None]
    rows = [
        (1, 1, {"id": str(change), "price_change_percentage_24h": change})
        for change in price_changes
    ]
    jobs.build_global_fact(warehouse, None)
    jobs.build_coin_table(warehouse, silver.get_valid_snapshots(snapshots(*rows)), None)
    assert warehouse.tables() == [jobs.COIN_ABT]
    coins_df = warehouse.read(jobs.COIN_ABT)
    expected_categories = zip(
        map(str, price_changes), ["baja", "media", "alta", "alta", "alta"]
    )
    assert_rows(coins_df.select("id", "volatility_category"), expected_categories)
    defaults_df = coins_df.select(
        "price_std", "market_cap_tier", "global_total_market_cap"
    ).distinct()
    assert_rows(defaults_df, [(0.0, "rest", None)])


def test_concentration_omits_others_row_when_all_coins_are_in_top_n(snapshots):
    bronze_df = snapshots(
        (1, 1, {"market_cap": 3.0}), (1, 1, {"id": "dos", "market_cap": 1.0})
    )
    coins_df = gold.build_coin_abt(
        gold.build_snapshot_fact(silver.get_valid_snapshots(bronze_df))
    )
    top_row = (1, "uno", 1, 3.0, 75.0)
    assert_rows(reports.concentration(coins_df), [top_row, (2, "dos", 1, 1.0, 25.0)])
    assert_rows(
        reports.concentration(coins_df, leaders=1),
        [top_row, (2, "Otros (1)", 1, 1.0, 25.0)],
    )


def test_daily_panel_skips_date_gaps_and_forward_fills_volume(snapshots):
    daily_values = [(1, 2.0, 10.0), (2, 0.0, None), (5, 3.0, 15.0), (6, 3.0, 1.0)]
    bronze_df = snapshots(
        *[(d, d, {"current_price": p, "total_volume": v}) for d, p, v in daily_values]
    )
    panel_df = gold.build_daily_panel(silver.get_valid_snapshots(bronze_df))
    assert_rows(
        panel_df.select(F.day("fecha"), "ret_1d", "vol_chg", "target_next"),
        [(1, None, None, 0), (2, -1.0, 0.0, 1), (5, None, 0.5, 0)],
    )


def test_screener_uses_latest_snapshot_per_coin(snapshots):
    def build_coin_row(day, coin_id, name, price, rank, market_cap):
        metrics = {
            "current_price": price,
            "market_cap_rank": rank,
            "market_cap": market_cap,
        }
        return day, day, {"id": coin_id, "name": name, **metrics}

    rows = [
        build_coin_row(1, "a", "Zeta", 1.0, 5.0, None),
        build_coin_row(1, "b", "Beta", 10.0, 5.0, 7.0),
        build_coin_row(1, "c", "Beta", 2.0, 1.0, 7.0),
        build_coin_row(1, "d", "Alfa", 2.0, 1.0, 9.0),
        build_coin_row(1, "e", "Gama", 2.0, 1.0, 1.0),
        build_coin_row(1, "unranked", "Aa", 2.0, None, 1.0),
        build_coin_row(1, "risen", "Aa", 2.0, 1.0, 1.0),
        build_coin_row(2, "risen", "Aa", 10.5, 1.0, 1.0),
    ]
    latest_df = gold.get_latest_snapshots(silver.get_valid_snapshots(snapshots(*rows)))
    for names, compared_ids in [(None, "bcde"), (["Zeta", "x' OR '1"], "a"), ([], "")]:
        result_df = reports.price_screener(latest_df, (1, 10), 5, names)
        expected = [
            (coin_id, position, coin_id in compared_ids)
            for position, coin_id in enumerate("dbcea", 1)
        ]
        assert_rows(result_df.select("crypto_id", "position", "compared"), expected)
