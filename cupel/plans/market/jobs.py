"""Market table definitions and the jobs that load them."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.dates import date_of
from cupel.plans.market import bronze, gold, silver
from cupel.quality import integrity
from cupel.quality.health import table_health
from cupel.quality.scores import ValidationCounts
from cupel.scratch import checkpoint
from cupel.session import run_concurrently
from cupel.warehouse import Replacement, Table, Warehouse, insert_new, with_lineage
from cupel.warehouse.merges import build_partition_filter

log = logging.getLogger(__name__)

BRONZE = Table("bronze.crypto_markets", partition_by=("ds",))
BRONZE_GLOBAL = Table("bronze.global_market")
REJECTED = Table("bronze.rejected_market_responses", ("response_id",))
SILVER = bronze.CONTRACT.target
QUARANTINE = Table("silver.quarantine_crypto_markets", SILVER.key, SILVER.partition_by)
DIM_COIN = Table("gold.dim_crypto", ("crypto_id",))
DIM_DATE = Table("gold.dim_tiempo", ("fecha_id",))
FACT = Table("gold.fact_crypto_markets", ("crypto_id", "snapshot_ts"), ("fecha_id",))
GLOBAL_FACT = Table("gold.fact_global_market", ("fecha_id",))
COIN_ABT = Table("gold.gold_abt_crypto", ("id",))

# Deduplication keys for bronze. Rows migrated from a legacy system have no `response_id` and
# may arrive in any number of batches.
GLOBAL_LOAD_KEY = ("response_id", "snapshot_ts", "ingested_at")
COIN_LOAD_KEY = (*GLOBAL_LOAD_KEY, "id")


class IngestReport(NamedTuple):
    rejected_responses: int
    rows_added: int
    total_rows: int
    snapshots: int


def _union_history(df: DataFrame, history: DataFrame | None) -> DataFrame:
    return df if history is None else df.unionByName(history, allowMissingColumns=True)


def ingest_markets(
    warehouse: Warehouse,
    responses: DataFrame,
    history: DataFrame | None = None,
    require_id: bool = False,
) -> IngestReport:
    """Append coin rows not yet in bronze, and record rejected responses with their reasons.

    `history` holds legacy bronze rows that predate the responses and are loaded the same way.
    """
    validated = checkpoint(bronze.validate_responses(responses))
    rejected = validated.dropna(subset=["cause"]).drop("coins")
    coins = bronze.extract_coin_rows(validated)
    if require_id:
        coins = coins.dropna(subset=["id"])
    bronze_rows = silver.with_day(_union_history(coins, history))
    counts = run_concurrently(
        warehouse.spark,
        lambda: insert_new(warehouse, REJECTED, rejected),
        lambda: insert_new(warehouse, BRONZE, bronze_rows, on=COIN_LOAD_KEY),
    )
    totals = (
        warehouse.read(BRONZE)
        .agg(F.count("*"), F.count_distinct("snapshot_ts"))
        .first()
    )
    report = IngestReport(*counts, *totals)
    log.info("%s: %s", BRONZE.name, report)
    return report


def ingest_global(
    warehouse: Warehouse, responses: DataFrame, history: DataFrame | None = None
) -> int:
    bronze_rows = _union_history(bronze.extract_global_rows(responses), history)
    return insert_new(warehouse, BRONZE_GLOBAL, bronze_rows, on=GLOBAL_LOAD_KEY)


def load_silver(
    warehouse: Warehouse, snapshots: DataFrame, partition_filter: Column | None = None
) -> ValidationCounts:
    """Overwrite the silver and quarantine `ds` partitions that match `partition_filter`.

    By default all partitions are rebuilt. Non-matching partitions are untouched, and a matching
    partition with no output rows is cleared. Both tables are replaced together, so an interrupted
    run never leaves a snapshot in both or in neither.
    """
    if partition_filter is None:
        partition_filter = F.lit(True)
    else:
        snapshots = silver.with_day(snapshots).filter(partition_filter)
    validated = checkpoint(silver.judged_snapshots(snapshots))
    validated = with_lineage(validated, BRONZE.name, bronze.CONTRACT.version)
    counts = warehouse.replace_together(
        Replacement(SILVER, silver.filter_valid(validated), partition_filter),
        Replacement(QUARANTINE, validated.dropna(subset=["reasons"]), partition_filter),
    )
    return ValidationCounts(*counts).logged(SILVER.name)


def backfill(warehouse: Warehouse, snapshots: DataFrame, is_new: Column) -> DataFrame:
    """Rebuild silver partitions with new or late-arriving bronze rows, and report on every day."""
    flagged = silver.with_day(snapshots).select("ds", is_new.alias("rebuilt"))
    partitions = checkpoint(
        flagged.groupBy("ds").agg(F.bool_or("rebuilt").alias("rebuilt"))
    )
    partition_filter = build_partition_filter(partitions.filter("rebuilt"), ["ds"])

    diff_columns = ["ds", *SILVER.key, "ingested_at"]
    before = checkpoint(warehouse.read(SILVER, partition_filter).select(*diff_columns))
    load_silver(warehouse, snapshots, partition_filter)
    after = warehouse.read(SILVER)
    changes = silver.diff_by_day(before, after.filter(partition_filter))
    return silver.build_backfill_report(
        partitions.dropna(subset=["ds"]), changes, after
    )


def build_coin_dimension(warehouse: Warehouse, valid_snapshots: DataFrame) -> None:
    warehouse.replace(DIM_COIN, gold.coin_dimension(valid_snapshots))


def build_star(warehouse: Warehouse, valid_snapshots: DataFrame) -> None:
    """Overwrite both dimensions and the fact table, then check referential integrity."""
    run_concurrently(
        warehouse.spark,
        lambda: build_coin_dimension(warehouse, valid_snapshots),
        lambda: warehouse.replace(DIM_DATE, gold.build_date_dimension(valid_snapshots)),
        lambda: warehouse.replace(
            FACT, with_lineage(gold.build_snapshot_fact(valid_snapshots), SILVER.name)
        ),
    )
    integrity.assert_audits_pass(
        {dim.name: _find_orphans(warehouse, dim) for dim in (DIM_COIN, DIM_DATE)}
    )


def build_global_fact(warehouse: Warehouse, global_market: DataFrame | None) -> None:
    """Overwrite the daily global market fact table, or skip it if the bronze table is missing."""
    if global_market is None:
        log.warning(
            "%s is absent, so %s is skipped", BRONZE_GLOBAL.name, GLOBAL_FACT.name
        )
        return
    daily_facts = gold.build_global_daily_fact(global_market)
    warehouse.replace(GLOBAL_FACT, with_lineage(daily_facts, BRONZE_GLOBAL.name))


def build_coin_table(
    warehouse: Warehouse, valid_snapshots: DataFrame, global_market: DataFrame | None
) -> None:
    sources = (
        [SILVER.name] if global_market is None else [SILVER.name, BRONZE_GLOBAL.name]
    )
    coins = gold.build_coin_abt(
        gold.build_snapshot_fact(valid_snapshots), global_market
    )
    warehouse.replace(COIN_ABT, with_lineage(coins, ",".join(sources)))


def run(
    warehouse: Warehouse,
    responses: DataFrame,
    market_history: DataFrame | None = None,
    global_history: DataFrame | None = None,
) -> None:
    """Load bronze, rebuild the silver partitions covered by the input, then build gold.

    A failed stage aborts the pipeline; rerun with the same input to recover.
    """
    run_in_parallel = partial(run_concurrently, warehouse.spark)
    run_in_parallel(
        lambda: ingest_markets(warehouse, responses, market_history, require_id=True),
        lambda: ingest_global(warehouse, responses, global_history),
    )
    input_dates = responses.select(date_of("fetched_at").alias("ds"))
    if market_history is not None:
        input_dates = input_dates.union(silver.with_day(market_history).select("ds"))
    partition_filter = build_partition_filter(input_dates, ["ds"])
    load_silver(warehouse, warehouse.read(BRONZE, partition_filter), partition_filter)
    valid_snapshots = warehouse.read(SILVER)
    global_market = warehouse.read_if_exists(BRONZE_GLOBAL)
    run_in_parallel(
        lambda: build_star(warehouse, valid_snapshots),
        lambda: build_global_fact(warehouse, global_market),
        lambda: build_coin_table(warehouse, valid_snapshots, global_market),
    )


def check_table_health(warehouse: Warehouse) -> DataFrame:
    """Report each market table's row count, freshness and status.

    For the fact table, also count orphan rows with no match in the coin dimension.
    """
    tables = [BRONZE, BRONZE_GLOBAL, SILVER, QUARANTINE]
    tables += [DIM_COIN, DIM_DATE, FACT, GLOBAL_FACT, COIN_ABT]
    orphan_count = F.lit(None).cast("bigint")
    if warehouse.exists(FACT) and warehouse.exists(DIM_COIN):
        orphan_count = _find_orphans(warehouse, DIM_COIN).select("violations").scalar()
    return table_health(warehouse, tables).select(
        "tabla",
        "filas",
        "ultima_ingesta",
        F.when(F.col("tabla") == FACT.name, orphan_count).alias("huerfanos"),
        "estado",
    )


def _find_orphans(warehouse: Warehouse, dimension: Table) -> DataFrame:
    return integrity.count_orphans(
        warehouse.read(FACT), dimension.key, warehouse.read(dimension)
    )
