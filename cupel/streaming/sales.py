"""Streaming validation of raw sales against the same contract as the batch job."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cupel.contracts import Contract, rows
from cupel.plans.sales.silver import CONTRACT
from cupel.quality.scores import ValidationCounts
from cupel.session import run_concurrently
from cupel.streaming.runner import append_once, batch_table, start
from cupel.warehouse import Warehouse

ACCEPTED = batch_table("silver.ventas_stream")
QUARANTINE = batch_table("silver.quarantine_ventas_stream")


def start_validation(
    warehouse: Warehouse,
    raw: DataFrame,
    contract: Contract = CONTRACT,
    every: str | None = None,
) -> StreamingQuery:
    """Write each sale exactly once: to silver if valid, else raw to quarantine with its reasons."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        accepted, quarantined = rows.split(batch, contract)
        counts = run_concurrently(
            warehouse.spark,
            lambda: append_once(warehouse, ACCEPTED, accepted, batch_id),
            lambda: append_once(warehouse, QUARANTINE, quarantined, batch_id),
        )
        ValidationCounts(*counts).logged(ACCEPTED.name)

    return start(warehouse, "ventas", raw, process_batch, every)
