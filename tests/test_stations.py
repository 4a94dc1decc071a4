import json
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cupel import Warehouse
from cupel.plans.stations import jobs, queries, silver, sql
from cupel.scratch import stage
from cupel.sources.raw import SCHEMAS, read_raw
from tests.bikes import VALID_PAYLOAD, at, reading, snapshots
from tests.helpers import (
    assert_tables_match,
    assert_matches_sql,
    assert_rows,
    snapshot_tables,
)


def test_bronze_ingest_preserves_full_station_payload(spark, source_dir):
    stations_df = queries.station_bronze_ingest(spark, source_dir)
    assert_matches_sql(
        stations_df.drop("station_payload"), sql.LANDED_STATIONS, source_dir
    )
    responses_df = read_raw(spark, source_dir, "bike_responses")
    responses_by_id = dict(
        responses_df.select("response_id", "response_json").collect()
    )
    for row in stations_df.collect():
        payloads = json.loads(responses_by_id[row.response_id])["network"]["stations"]
        assert json.loads(row.station_payload) == payloads[row.position]


def test_ingested_responses_load_to_silver_and_failures_are_recorded(
    spark, warehouse, medium_dir
):
    responses_df = read_raw(spark, medium_dir, "bike_responses")
    jobs.ingest(warehouse, responses_df)
    assert jobs.load_status(warehouse, warehouse.read(jobs.BRONZE)) > 0
    expected_df = responses_df.filter(
        "endpoint = 'network' AND status_code IS DISTINCT FROM 200"
    )
    failed_df = warehouse.read(jobs.FAILED).filter("cause = 'status_not_200'")
    assert_rows(failed_df.select("response_id", "network_id"), expected_df)


def test_station_status_keeps_only_valid_readings(spark):
    valid_cases = {
        "plain": (
            {"free_bikes": "13", "empty_slots": 1},
            (14, Decimal("0.9286"), False, False),
        ),
        "no bikes": ({"free_bikes": 0}, (5, 0, True, False)),
        "no docks": ({"empty_slots": "n/a", "extra": "flat"}, (5, 1, False, True)),
        "nothing": ({"free_bikes": 0, "empty_slots": 0}, (0, None, True, True)),
        "vast": (
            {"free_bikes": 2**31 - 1, "empty_slots": 2**31 - 1},
            (None, Decimal("0.5"), False, False),
        ),
    }
    invalid_cases = [
        {"extra": {"renting": 0}},
        {"extra": {"online": "False"}},
        {"free_bikes": -1},
        {"free_bikes": 1.5},
        {"empty_slots": -2},
        {"latitude": 95},
        {"longitude": "NaN"},
    ]
    rows = [reading(0, "plain", **overrides) for overrides in invalid_cases]
    rows += [
        reading(0, name, **overrides) for name, (overrides, _) in valid_cases.items()
    ]
    status_df = silver.station_status(snapshots(spark, *rows, reading(0, "plain")))
    assert_rows(
        status_df.select(
            "station_id", "total_slots", "occupancy_rate", "is_empty", "is_full"
        ),
        [(name, *expected) for name, (_, expected) in valid_cases.items()],
    )


def test_incremental_load_reads_above_watermark(spark, warehouse):
    assert jobs.load_status(warehouse, snapshots(spark, reading(1), reading(5.5))) == 2
    updated_df = snapshots(
        spark, reading(1), reading(5.5), reading(5.25), reading(5.75)
    )
    assert [jobs.load_status(warehouse, updated_df) for _ in range(2)] == [1, 0]
    assert jobs.load_status(warehouse, updated_df, lookback=timedelta(hours=1)) == 1


def test_refresh_rebuilds_only_trailing_hours(spark, warehouse):
    def read_hourly_counts():
        return warehouse.read(jobs.HOURLY).select(F.hour("hour_bucket"), "snapshots")

    jobs.run(warehouse, snapshots(spark, reading(5), reading(6), reading(9)))
    late_df = snapshots(spark, reading(5.5), reading(6.5), reading(9.5))
    for _ in range(2):
        jobs.run(warehouse, late_df, as_of=at(9.5), lookback=timedelta(days=1))
        assert_rows(read_hourly_counts(), [(5, 1), (6, 2), (9, 2)])
    jobs.run(warehouse, snapshots(spark, reading(11), reading(20)))
    assert_rows(read_hourly_counts(), [(5, 1), (6, 2), (9, 2), (11, 1), (20, 1)])


def test_late_reading_updates_dimension_and_live_state(spark, warehouse):
    jobs.run(warehouse, snapshots(spark, reading(20)))
    late_df = snapshots(spark, reading(2), reading(3, "late"))
    jobs.run(warehouse, late_df, as_of=at(20), lookback=timedelta(days=1))
    dimension_df = warehouse.read(jobs.DIM_STATION).select(
        "station_id", "first_seen", "last_seen"
    )
    assert_rows(dimension_df, [("s", at(2), at(20)), ("late", at(3), at(3))])
    live_df = warehouse.read(jobs.CURRENT).select("station_id", "snapshot_at")
    assert_rows(live_df, [("s", at(20)), ("late", at(3))])


def test_responses_resume_from_poll_watermark_after_failure(
    spark, warehouse, monkeypatch, caplog
):
    def make_response(response_id, hours, station_id, free_bikes):
        payload = VALID_PAYLOAD | {"id": station_id, "free_bikes": free_bikes}
        body = json.dumps(
            {"network": {"stations": [payload, payload | {"free_bikes": 99}]}}
        )
        return response_id, "network", "n", 200, body, at(hours)

    def simulate_failure(*_):
        raise InterruptedError

    first_run = jobs.deliver(
        warehouse, snapshots(spark, reading(1), reading(10)), catch_up=False
    )
    assert_rows(
        jobs.build_run_report(warehouse, first_run),
        [(1, "n", None, 2, 0, 2, 2, 1, 5, 2, 0)],
    )

    responses = [
        make_response(0, 10, "skipped", 1),
        make_response(1, 11, "new", 2),
        make_response(2, 20, "s", 7),
    ]
    inputs = {"responses": spark.createDataFrame(responses, SCHEMAS["bike_responses"])}
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(jobs, "merge_dimensions", simulate_failure)
        jobs.deliver(warehouse, **inputs, number=2, catch_up=False)
    second_run = jobs.deliver(warehouse, **inputs, number=2, catch_up=False)
    # Hour 11 is outside the first run and the second run's trailing window, so it has no fact row.
    assert_rows(
        jobs.build_run_report(warehouse, second_run),
        [(2, "n", at(10), 6, 2, 2, 1, 2, 9, 3, 1)],
    )
    assert "2 readings came at or below the watermark" in caplog.text

    jobs.deliver(warehouse, lookback=timedelta(hours=12))
    assert warehouse.read(jobs.CURRENT).filter("station_id = 'skipped'").count() == 1


def test_incremental_runs_match_full_load(spark, warehouse, small_dir):
    raw_df = read_raw(spark, small_dir, "station_snapshots")
    full_load_warehouse = Warehouse.scratch(spark)
    jobs.run(full_load_warehouse, raw_df)
    jobs.run(warehouse, raw_df.filter("ingested_at < '2025-03-29 10:30'"))
    # Simulate a run interrupted after the silver load.
    jobs.load_status(warehouse, raw_df.filter("ingested_at < '2025-03-30 01:30'"))
    jobs.run(warehouse, raw_df)
    assert_tables_match(warehouse, snapshot_tables(full_load_warehouse))


def test_dimension_merges_are_order_independent(spark, warehouse, medium_dir):
    status_df = stage(
        silver.station_status(read_raw(spark, medium_dir, "station_snapshots"))
    )
    full_load_warehouse = Warehouse.scratch(spark)
    jobs.merge_dimensions(full_load_warehouse, status_df)
    for predicate in (
        "snapshot_at >= '2025-03-29 12:00'",
        "snapshot_at < '2025-03-29 12:00'",
    ):
        jobs.merge_dimensions(warehouse, status_df.filter(predicate))
    assert_tables_match(warehouse, snapshot_tables(full_load_warehouse))
