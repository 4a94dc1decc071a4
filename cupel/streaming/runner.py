"""Helpers for streaming into a warehouse and replaying a stored table as a stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cupel.functions.columns import holds
from cupel.paths import StoragePath
from cupel.scratch import create_scratch_dir
from cupel.warehouse import Table, Warehouse
from cupel.warehouse.tables import COMPRESSION

# The partition column of tables that a stream appends to.
BATCH_ID_COLUMN = "batch_id"
MIN_ROWS_PER_FILE = 5000
BATCH_BYTES = 100 << 30


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    handle: Callable[[DataFrame, int], object],
    every: str | None = None,
) -> StreamingQuery:
    """Call `handle` on each micro-batch of `stream`, resuming from the checkpoint for `name`.

    With a trigger interval `every`, such as "5 minutes", the query keeps running; otherwise it
    stops once caught up. Failed batches are retried with the same id, so `handle` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{warehouse.root}/progress/{name}")
        .trigger(**trigger)
        .start()
    )


def batch_table(name: str, key: tuple[str, ...] = ()) -> Table:
    """Define a table partitioned by batch id, for use with `append_once`."""
    return Table(name, key, (BATCH_ID_COLUMN,), rebalance=False)


def append_once(
    warehouse: Warehouse, table: Table, rows: DataFrame, batch_id: int
) -> int:
    """Append a micro-batch idempotently by overwriting its own partition."""
    batch = rows.withColumn(BATCH_ID_COLUMN, F.lit(batch_id).cast("bigint"))
    return warehouse.replace_partitions(table, batch, into={BATCH_ID_COLUMN: batch_id})


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files that arrive in `folder` or its subfolders.

    A backlog is processed in batches of about `batch_bytes`, oldest files first.
    """
    options = {"recursiveFileLookup": "true", "maxBytesPerTrigger": batch_bytes}
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def replay(
    rows: DataFrame,
    schema: StructType | str,
    order_by: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    batches: int = 3,
) -> None:
    """Replay a stored table through a streaming job, so backfills use the same code as live runs.

    The rows are delivered unchanged, in batches of roughly equal size, ordered by the `order_by`
    column. `start_query` is called once per batch, simulating scheduled runs.
    """
    spark = rows.sparkSession
    staging_dir = create_scratch_dir(spark, "replay")
    fractions = [step / batches for step in range(1, batches)] or [1.0]
    count, quantiles = rows.agg(
        F.count("*"), F.percentile_approx(order_by, fractions, 100)
    ).first()
    bounds = [
        F.lit(str(value)).cast(rows.schema[order_by].dataType)
        for value in quantiles or []
    ]
    batch_index = sum(
        (holds(F.col(order_by) > bound).cast("int") for bound in bounds), F.lit(0)
    )
    # Each file is read by one task, so write enough files per batch to use all cores.
    rows_per_file = count // (batches * spark.sparkContext.defaultParallelism)
    input_dir = create_scratch_dir(spark, "inbox")
    for index in range(batches):
        # A single write partitioned by batch would sort the whole table and spill to disk.
        writer = rows.filter(batch_index == index).write
        writer = writer.option(
            "maxRecordsPerFile", max(rows_per_file, MIN_ROWS_PER_FILE)
        )
        staged_path = f"{staging_dir}/{index}"
        writer.parquet(staged_path, compression=COMPRESSION)
        if index == 0 or not spark.read.schema(schema).parquet(staged_path).isEmpty():
            StoragePath(spark, staged_path).move_to(
                StoragePath(spark, f"{input_dir}/{index}")
            )
        start_query(read_parquet_stream(spark, input_dir, schema)).awaitTermination()
