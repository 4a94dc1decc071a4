"""Tests for the shuffle, sort and write costs of station jobs. All readings are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from cupel.operators.ranking import (
    first_per_key_range_partitioned,
    latest_per_key,
    prune_stale_rows,
)
from cupel.plans.stations import jobs, silver
from cupel.scratch import stage
from cupel.streaming import queries, runner, stations
from tests.bikes import VALID_PAYLOAD, reading, snapshots
from tests.costs import little_memory, measured
from tests.helpers import assert_rows, list_data_files

STATIONS, HOURS = 20, 30
ROW_COUNT = STATIONS * HOURS
# Bytes of incompressible padding added to each payload.
PADDING = 1024


@pytest.fixture(scope="module")
def polls(spark):
    """Return hourly readings for each station, spanning two days."""
    rows = [
        reading(hour, f"s{index}") for hour in range(HOURS) for index in range(STATIONS)
    ]
    hashes = [
        F.expr(f"sha2(ingestion_id || '-{salt}', 512)") for salt in range(PADDING // 64)
    ]
    json_prefix = json.dumps(VALID_PAYLOAD)[:-1] + ', "description": "'
    payload = F.concat(F.lit(json_prefix), *hashes, F.lit('"}'))
    return stage(snapshots(spark, *rows).withColumn("station_payload", payload))


@pytest.fixture
def drain(spark, warehouse, tmp_path):
    """Provide a function that runs a streaming job on one micro-batch and returns its metrics."""

    def run_batch(job, df):
        df.write.mode("append").parquet(input_dir := str(tmp_path / "inbox"))
        with measured(spark) as metrics:
            job(
                warehouse, runner.read_parquet_stream(spark, input_dir, df.schema)
            ).awaitTermination()
        return metrics

    return run_batch


def test_replay_does_not_sort_table(spark, warehouse, polls):
    batch_sizes = []

    def start_query(stream_df):
        return runner.start(
            warehouse, "n", stream_df, lambda df, _: batch_sizes.append(df.count())
        )

    with little_memory(spark), measured(spark) as metrics:
        runner.replay(polls, polls.schema, "ingestion_id", start_query)
    assert len(batch_sizes) == 3 and sum(batch_sizes) == ROW_COUNT
    assert metrics.spilled_bytes == 0


def test_silver_insert_shuffles_each_reading_once(spark, warehouse, polls):
    jobs.insert_readings(warehouse, polls.filter(F.col("ingestion_id") < STATIONS))
    with measured(spark) as metrics:
        assert jobs.insert_readings(warehouse, polls) == ROW_COUNT - STATIONS
    assert metrics.shuffled_rows < 1.5 * ROW_COUNT


def test_skewed_key_is_reduced_before_range_partitioning(spark):
    df = spark.range(20_000).withColumn("key", F.when(F.col("id") < 3, F.col("id")))
    with measured(spark) as metrics:
        deduplicated_df = first_per_key_range_partitioned(df, ["key"], ["id"])
        assert_rows(deduplicated_df, [(0, 0), (1, 1), (2, 2), (3, None)])
    assert metrics.shuffled_rows < 100


def test_hourly_fact_rebuild_uses_one_shuffle(spark, warehouse, polls):
    jobs.insert_readings(warehouse, polls)
    with measured(spark) as metrics:
        jobs.rebuild_hourly_fact(warehouse, F.lit(True))
    assert metrics.shuffled_rows <= ROW_COUNT == warehouse.read(jobs.HOURLY).count()
    assert len(list_data_files(warehouse, jobs.HOURLY)) < 2 * HOURS


def test_bronze_ingest_does_not_shuffle_or_sort_payloads(spark, warehouse, polls):
    with little_memory(spark), measured(spark) as metrics:
        jobs.ingest(warehouse, polls=polls)
    assert metrics.shuffled_rows < STATIONS and metrics.spilled_bytes == 0
    bronze_df = warehouse.read(jobs.BRONZE).filter("ds = date(ingested_at) AND run = 1")
    assert_rows(bronze_df.select(*polls.columns), polls)


@pytest.mark.parametrize("days", [2, jobs.FEW_DAYS + 1])
def test_ingest_is_idempotent_for_any_date_range(spark, warehouse, days):
    undated_row = (*reading(0)[:-1], None)
    df = snapshots(spark, undated_row, *[reading(24 * day) for day in range(days)])
    for _ in range(2):
        jobs.ingest(warehouse, polls=df)
    bronze_df = warehouse.read(jobs.BRONZE).select("ingestion_id", "ds")
    assert_rows(bronze_df, df.withColumn("ds", F.to_date("ingested_at")))


def test_activity_shuffles_each_key_once(warehouse, polls, drain):
    drain(stations.start_activity, polls.filter(F.col("ingestion_id") < STATIONS))
    assert drain(stations.start_activity, polls).shuffled_rows < 1.5 * ROW_COUNT
    assert_rows(
        warehouse.read(stations.ACTIVITY).select("readings"), [(STATIONS,)] * HOURS
    )


def test_on_time_payloads_are_not_shuffled_or_sorted(spark, warehouse, polls, drain):
    late_df = snapshots(
        spark, reading(HOURS - 4.5), reading(HOURS - 4), first_id=ROW_COUNT
    )
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    original_threshold = spark.conf.get(config_key)
    spark.conf.set(config_key, "-1")
    try:
        with little_memory(spark):
            metrics = drain(stations.start_lateness, polls.unionByName(late_df))
    finally:
        spark.conf.set(config_key, original_threshold)
    assert metrics.shuffled_bytes + metrics.spilled_bytes < ROW_COUNT * PADDING / 4
    assert_rows(warehouse.read(stations.LATE).select("ingestion_id"), [(ROW_COUNT,)])
    assert warehouse.read(stations.ON_TIME).count() == ROW_COUNT + 1


def test_live_state_backfill_does_not_shuffle_or_spill_payloads(spark, polls, tmp_path):
    polls.write.parquet(str(tmp_path / "station_snapshots.parquet"))
    with little_memory(spark), measured(spark) as metrics:
        live_df = queries.stream_station_current(spark, str(tmp_path))
    assert metrics.shuffled_bytes + metrics.spilled_bytes < ROW_COUNT * PADDING / 4
    assert_rows(
        live_df.select("ingestion_id"), zip(range(ROW_COUNT - STATIONS, ROW_COUNT))
    )


def test_live_state_does_not_sort_stale_readings(spark, warehouse, polls, drain):
    with little_memory(spark):
        metrics = drain(stations.start_live, polls)
    assert metrics.spilled_bytes == 0
    live_df = warehouse.read(stations.LIVE).select("ingestion_id")
    assert_rows(live_df, zip(range(ROW_COUNT - STATIONS, ROW_COUNT)))


def test_only_valid_readings_supersede_earlier_readings(spark):
    def make_undated(station_id):
        return *reading(0, station_id)[:-1], None

    expected = [
        reading(1, "broken"),
        reading(2, "tied"),
        reading(3, None),
        make_undated("undated"),
    ]
    invalid = [
        reading(9, station_id, free_bikes=-1)
        for station_id in ("broken", "undated", "never")
    ]
    superseded = [
        reading(0, "broken"),
        reading(2, "tied"),
        make_undated("tied"),
        reading(1, None),
    ]
    latest_df = silver.get_latest_readings(
        snapshots(spark, *expected, *invalid, *superseded)
    )
    assert_rows(latest_df.select("ingestion_id"), zip(range(len(expected))))


@pytest.mark.parametrize("buckets", [1, 7, 1000])
def test_pruning_preserves_latest_rows_on_bucket_collisions(spark, buckets):
    df = spark.range(500).withColumn("key", F.floor(F.col("id") / 10))
    pruned_df = prune_stale_rows(df, df, ["key"], "id", buckets)
    assert_rows(
        latest_per_key(pruned_df, ["key"], "id"),
        [(10 * key + 9, key) for key in range(50)],
    )
