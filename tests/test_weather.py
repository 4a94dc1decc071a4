"""Test the weather pipeline on small tables. All payloads, including corrupt ones, are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cupel import Warehouse
from cupel.plans.weather import gold, jobs, reports, silver
from cupel.sources.raw import SCHEMAS, read_raw
from tests.helpers import (
    assert_tables_match,
    assert_rows,
    changed_partitions,
    snapshot_tables,
    list_data_files,
)

DAYS = ["2025-04-01", "2025-04-02", "2025-04-03", "2025-04-04"]


@pytest.fixture
def answers(spark):
    """Return a factory that builds one city's raw API responses from `(ingestion hour, payload)`."""

    def build(*responses, city="Salta"):
        serialized = [
            (hour, body if isinstance(body, str) else json.dumps(body))
            for hour, body in responses
        ]
        return spark.createDataFrame(
            [
                (hour, city, 0.0, 0.0, text, datetime(2025, 4, 1, hour))
                for hour, text in serialized
            ],
            SCHEMAS["weather_raw"],
        )

    return build


def hourly(temperature, rain=(), wind=()):
    times = [f"2025-04-01T{12 + hour}:00" for hour in range(len(temperature))]
    readings = {
        "temperature_2m": temperature,
        "precipitation": rain,
        "wind_speed_10m": wind,
    }
    return {"hourly": {"time": times, **readings}}


def daily(max_temps, min_temps, rain):
    arrays = {
        "temperature_2m_max": max_temps,
        "temperature_2m_min": min_temps,
        "precipitation_sum": rain,
    }
    return {"daily": {"time": DAYS, **arrays}}


def test_first_observation_is_kept_even_with_null_readings(warehouse, answers):
    def build_current_payload(**readings):
        return {"current": {"time": "2025-04-01T09:00", **readings}}

    initial_df = answers(
        (1, build_current_payload(temperature_2m="n/a", weather_code=2.5)),
        (2, '{"current": {'),
    )
    assert jobs.load_observations(warehouse, initial_df) == (1, 1)
    assert jobs.load_observations(
        warehouse, answers((3, build_current_payload(temperature_2m=20)))
    ) == (0, 1)
    stored_df = warehouse.read(jobs.OBSERVATIONS).select(
        "raw_id", "temperatura_c", "weather_code"
    )
    assert_rows(stored_df, [(1, None, None)])


def test_daily_arrays_are_zipped_to_shortest_length(answers):
    arrays = dict.fromkeys(silver.DAILY_FIELDS.values(), [1, "2", "x", 4])
    complete = {
        "time": [DAYS[0], "pronto", DAYS[2], DAYS[3]],
        **arrays,
        "weather_code": [0, 1, 2],
    }
    partial = {
        key: value for key, value in complete.items() if key != "precipitation_sum"
    }
    forecasts_df = silver.latest_forecasts(
        answers((1, {"daily": complete}), (2, {"daily": partial}))
    )
    result_df = forecasts_df.select(
        F.day("fecha_pronostico"), "temp_max_c", "weather_code", "raw_id"
    )
    assert_rows(result_df, [(1, 1.0, 0, 1), (3, None, 2, 1)])


def test_stale_or_invalid_forecasts_do_not_overwrite_existing_rows(warehouse, answers):
    assert jobs.load_hourly(warehouse, None) == (0, 0, 0, 0)
    assert jobs.load_hourly(warehouse, answers((5, hourly([10, None])), (6, {}))) == (
        2,
        0,
        2,
        1,
    )
    assert jobs.load_hourly(warehouse, answers((9, hourly([61, 5], wind=[1, -1])))) == (
        2,
        2,
        0,
        0,
    )
    jobs.load_hourly(warehouse, answers((1, hourly([1, 2, 3]))))
    stored_df = warehouse.read(jobs.HOURLY).select("temperature_2m", "source_raw_id")
    assert_rows(stored_df, [(10.0, 5), (None, 5), (3.0, 1)])


def test_empty_hourly_table_fails_quality_check(warehouse, answers):
    assert not jobs.load_distinct_hourly_forecasts(
        warehouse, answers((1, hourly([10])))
    )
    duplicates_df = answers((1, hourly([10], ["0"])), (2, hourly(["10.0"], [0])))
    assert jobs.load_distinct_hourly_forecasts(warehouse, duplicates_df)
    assert warehouse.read(jobs.DISTINCT_HOURLY_FORECASTS).count() == 1


def test_alert_priority_is_heat_then_cold_then_rain(answers):
    daily_payload = daily([31, 30, 30, 30], [4, 4, 5, 5], [20, 20, 11, 10])
    alerts_df = gold.build_forecast_alerts(
        silver.get_complete_forecasts(answers((1, daily_payload)))
    )
    expected = enumerate(["Alerta Calor", "Alerta Frío", "Alerta Lluvia", "Normal"])
    assert_rows(alerts_df.select("position", "alerta_climatica"), expected)


@pytest.mark.parametrize(
    "payload, verdict",
    [
        (hourly([9] * 4, [1.5] * 4, [30]), ("lluvioso", 10)),
        (hourly([20], [0], [29.995]), ("ventoso", 80)),
        (hourly([9.99, 10], [2.4, 2.6]), ("agradable", 100)),
        (hourly([28.01]), ("caluroso", 85)),
        (hourly([None]), ("agradable", 100)),
    ],
)
def test_outdoor_scores_use_rounded_values(answers, payload, verdict):
    scores_df = gold.score_outdoor_days(silver.hourly_forecasts(answers((1, payload))))
    assert_rows(scores_df.select("weather_category", "outdoor_score"), [verdict])


def test_pivot_uses_provided_date_range(answers):
    scores_df = gold.score_outdoor_days(
        silver.hourly_forecasts(answers((1, hourly([20]))))
    )
    pivot_df = reports.pivot_cities_by_day(scores_df, last_day=date(2025, 4, 2), days=2)
    assert_rows(pivot_df, [("Salta", Decimal(20), None, Decimal(0), None, 100.0)])


def test_city_summary_uses_six_hour_lookback_and_rounds_half_to_even(
    warehouse, answers
):
    stale = daily([50] * 4, [50] * 4, [50] * 4)
    future = daily([60], [60], [60])
    raw_df = answers(
        (1, stale), (2, daily([0.1, 0.15], [0.1, 0.17], [0.2])), (9, future)
    )
    for _ in range(2):
        jobs.build_city_summary(warehouse, raw_df, as_of=datetime(2025, 4, 1, 8))
    expected_metrics = map(Decimal, ["0.12", "0.14", "0.15", "0.1", "0.2"])
    assert_rows(warehouse.read(jobs.CITY_SUMMARY), [("Salta", 2, *expected_metrics, 1)])
    assert warehouse.read(jobs.RECENT_FORECASTS).count() == 2


def test_incremental_load_matches_full_load(spark, warehouse, small_dir):
    raw_df = read_raw(spark, small_dir, "weather_raw")
    full_load_warehouse = Warehouse.scratch(spark)
    jobs.run(full_load_warehouse, raw_df)
    jobs.run(warehouse, raw_df.filter("ingested_at < '2025-03-30 12:00'"))
    jobs.run(warehouse, raw_df.filter("ingested_at >= '2025-03-30 00:00'"))
    expected = snapshot_tables(full_load_warehouse)
    # This table also retains forecasts that were recent when the first batch ran.
    full_load_forecasts = expected.pop(jobs.RECENT_FORECASTS.name)
    assert set(full_load_forecasts) < set(
        snapshot_tables(warehouse, "silver")[jobs.RECENT_FORECASTS.name]
    )
    assert_tables_match(warehouse, expected)


def test_incremental_load_rewrites_only_affected_partitions(spark, warehouse, answers):
    def build_payload(day):
        current_data = {
            "time": f"{day}T09:00",
            "temperature_2m": 10,
            "precipitation": 1,
        }
        hourly_data = {
            "time": [f"{day}T02:00"],
            "temperature_2m": [9],
            "precipitation": [0],
        }
        return {"current": current_data, "hourly": hourly_data}

    daily_payload = {
        "daily": {
            "time": DAYS,
            **dict.fromkeys(silver.DAILY_FIELDS.values(), [12, 0, 13, 0]),
        }
    }
    initial_responses = [
        (1, daily_payload),
        (2, build_payload(DAYS[0])),
        (3, build_payload(DAYS[1])),
    ]
    new_response = (5, build_payload(DAYS[2]))
    full_load_warehouse = Warehouse.scratch(spark)
    jobs.run(full_load_warehouse, answers(*initial_responses, new_response))
    jobs.run(warehouse, answers(*initial_responses))
    # 02:00 UTC falls on the previous day in local time.
    expected_partitions = {
        jobs.DAILY_FACT: {DAYS[2]},
        jobs.ERROR_FACT: {DAYS[2]},
        jobs.OUTDOOR_DAYS: {DAYS[1]},
    }
    expected_partitions |= {
        jobs.ALERTS: set(),
        jobs.DISTINCT_HOURLY_FORECASTS: {DAYS[2]},
    }
    files_before = {
        table: list_data_files(warehouse, table) for table in expected_partitions
    }
    jobs.run(warehouse, answers(new_response))
    for table, days in expected_partitions.items():
        assert changed_partitions(warehouse, table, files_before[table]) == days
    assert_tables_match(warehouse, snapshot_tables(full_load_warehouse))

    status_df = jobs.status(warehouse, as_of=datetime(2025, 4, 1, 7)).filter(
        "tabla LIKE '%forecast%'"
    )
    assert_rows(
        status_df.withColumn("ultima_ingesta", F.hour("ultima_ingesta")),
        [
            ("weather_forecast_upsert", "silver", 4, 4, 1, "rojo", None, None),
            (
                "weather_forecast_error_fact",
                "gold",
                3,
                3,
                5,
                "amarillo",
                5,
                Decimal("66.7"),
            ),
        ],
    )
