"""Tests for streaming jobs with restarts, replayed micro-batches and late data."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cupel.plans.stations import jobs
from cupel.sources.synthetic import generate_synthetic_sales
from cupel.streaming import runner, sales, stations
from tests.bikes import at, reading, snapshots
from tests.helpers import assert_rows, changed_partitions, list_data_files


@pytest.fixture
def deliver(spark, warehouse, tmp_path, monkeypatch):
    """Provide a function that appends rows to the input directory and runs a streaming job twice.

    The first attempt fails after writing its tables but before Spark commits the batch to the
    checkpoint, so every batch is replayed by a restarted query.
    """
    input_dir = str(tmp_path / "inbox")

    def start_failing_query(warehouse, name, stream, handle, *args, **kwargs):
        def handle_and_fail(batch_df, batch_id):
            handle(batch_df, batch_id)
            raise InterruptedError("stopped before the commit")

        return runner.start(warehouse, name, stream, handle_and_fail, *args, **kwargs)

    def run_with_restart(job, df):
        df.write.mode("append").parquet(input_dir)
        stream_df = spark.readStream.schema(df.schema).parquet(input_dir)
        with monkeypatch.context() as patch:
            for module in (sales, stations):
                patch.setattr(module, "start", start_failing_query)
            with pytest.raises(
                StreamingQueryException, match="stopped before the commit"
            ):
                job(warehouse, stream_df).awaitTermination()
        job(warehouse, stream_df).awaitTermination()

    return run_with_restart


def test_hourly_stream_applies_late_readings_and_ignores_duplicates(
    spark, warehouse, deliver
):
    first_batch = [reading(0, free_bikes=1), reading(0.5, free_bikes=-1), reading(20)]
    deliver(stations.start_hourly, snapshots(spark, *first_batch))
    second_batch = [
        reading(0, free_bikes=9),
        reading(0.5, free_bikes=3),
        reading(0.5, free_bikes=7),
    ]
    deliver(stations.start_hourly, snapshots(spark, *second_batch, first_id=10))
    status_df = warehouse.read(jobs.STATUS).select("snapshot_at", "free_bikes")
    assert_rows(status_df, [(at(0), 1), (at(0.5), 3), (at(20), 5)])
    hourly_df = warehouse.read(jobs.HOURLY).select(
        "hour_bucket", "snapshots", "avg_free_bikes"
    )
    assert_rows(hourly_df, [(at(0), 2, 2), (at(20), 1, 5)])


def test_live_state_is_independent_of_arrival_order(spark, warehouse, deliver):
    deliver(
        stations.start_live,
        snapshots(spark, reading(5), reading(5, "other"), first_id=10),
    )
    late_batch = [
        reading(5, name=None),
        reading(4, "other"),
        reading(9, "other", latitude=None),
    ]
    deliver(stations.start_live, snapshots(spark, *late_batch))
    live_df = warehouse.read(stations.LIVE).select(
        "station_id", "station_name", "ingestion_id"
    )
    assert_rows(live_df, [("s", None, 0), ("other", "Plaza", 11)])


def test_watermark_persists_across_restarts_and_advances_within_batch(
    spark, warehouse, deliver
):
    for first_id, hours in [(0, [1, 10.5, 7, 6.9]), (10, [2]), (20, [6, 8, 14, 8])]:
        deliver(
            stations.start_lateness,
            snapshots(spark, *map(reading, hours), first_id=first_id),
        )
    late_df = warehouse.read(stations.LATE).select(
        "ingestion_id", "stream_clock", "cutoff"
    )
    assert_rows(
        late_df, [(n, at(10.5), at(7)) for n in (3, 10, 20)] + [(23, at(14), at(11))]
    )
    on_time_df = warehouse.read(stations.ON_TIME).select("ingestion_id")
    assert_rows(on_time_df, [(0,), (1,), (2,), (21,), (22,)])


def test_activity_counts_each_reading_once_regardless_of_lateness(
    spark, warehouse, deliver
):
    deliver(
        stations.start_activity, snapshots(spark, reading(1), reading(8), reading(10))
    )
    files_before = list_data_files(warehouse, stations.ACTIVITY)
    deliver(stations.start_activity, snapshots(spark, *map(reading, [1, 1.5, 8, 8.5])))
    hourly_df = warehouse.read(stations.ACTIVITY).select(
        F.hour("hour_bucket"), "readings"
    )
    assert_rows(hourly_df, [(1, 2), (8, 2), (10, 1)])
    assert len(changed_partitions(warehouse, stations.ACTIVITY, files_before)) == 2


def test_backlog_is_processed_in_bounded_batches(spark, warehouse, tmp_path):
    batch_sizes = []
    input_dir = str(tmp_path / "backlog")
    spark.range(0, 30, 1, 3).write.parquet(input_dir)
    stream_df = runner.read_parquet_stream(spark, input_dir, "id bigint", batch_bytes=1)
    query = runner.start(
        warehouse, "sizes", stream_df, lambda df, _: batch_sizes.append(df.count())
    )
    query.awaitTermination()
    assert batch_sizes == [10, 10, 10]


def test_sales_replay_is_idempotent_and_preserves_source_duplicates(
    spark, warehouse, deliver
):
    for _ in range(2):
        deliver(sales.start_validation, generate_synthetic_sales(spark, 200))
    assert [
        warehouse.read(table).count() for table in (sales.ACCEPTED, sales.QUARANTINE)
    ] == [396, 4]


def test_replay_delivers_rows_exactly_once_in_order(spark, warehouse):
    batches = []

    def record_batch(batch_df, _):
        batches.append(sorted(row.id for row in batch_df.collect()))

    df = spark.range(100).repartition(5)
    start_query = partial(runner.start, warehouse, "note", handle=record_batch)
    runner.replay(df, "id bigint", "id", start_query, batches=4)
    assert len(batches) == 4 and sum(batches, []) == list(range(100))
    assert (Path(warehouse.root) / "progress" / "note" / "commits" / "3").exists()
