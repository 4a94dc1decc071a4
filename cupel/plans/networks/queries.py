"""Directory and contract jobs, run from a folder of raw tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cupel.contracts import Contract
from cupel.contracts.builds import build_from_folder
from cupel.contracts.tables import QUARANTINE, build_table
from cupel.plans.networks import directory, jobs, silver
from cupel.plans.networks.silver import AVAILABILITY, NETWORKS, SNAPSHOTS, STATIONS
from cupel.scratch import stage
from cupel.session import run_concurrently
from cupel.sources.raw import read_payloads, read_raw
from cupel.warehouse import Warehouse

BIKE_CONTRACTS = (NETWORKS, STATIONS, AVAILABILITY, silver.REQUESTS, silver.CLOSINGS)


def _read_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_payloads(spark, source_dir, "station_snapshots")


def _read_contract_source(
    spark: SparkSession, source_dir: str, contract: Contract
) -> DataFrame:
    reader = read_payloads if contract.source.payload_column else read_raw
    return reader(spark, source_dir, contract.source.table.removeprefix("bronze."))


def _build_contract_table(
    warehouse: Warehouse, source_dir: str, contract: Contract
) -> DataFrame:
    source = _read_contract_source(warehouse.spark, source_dir, contract)
    build_table(warehouse, contract, {contract.source.table: source})
    return warehouse.read(contract.target).select(*contract.names)


def network_directory_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the raw directory pages and return each run's networks with string attributes."""
    warehouse = Warehouse.scratch(spark)
    jobs.ingest_directory(warehouse, read_payloads(spark, source_dir, "bike_responses"))
    return warehouse.read(jobs.DIRECTORY).drop("extra")


def network_asof_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each network poll with its directory entry as of the poll time."""
    return directory.join_polls_to_directory_asof(
        read_raw(spark, source_dir, "station_snapshots"),
        read_raw(spark, source_dir, "bike_networks"),
    )


def station_barrio_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every known station position with the neighbourhoods that contain it."""
    warehouse = Warehouse.scratch(spark)
    barrios = read_raw(spark, source_dir, "barrios")
    jobs.publish_assignments(warehouse, _read_snapshots(spark, source_dir), barrios)
    return warehouse.read(jobs.ASSIGNMENTS)


def contract_daily_networks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the valid networks from each day's latest directory snapshot."""
    return _build_contract_table(Warehouse.scratch(spark), source_dir, NETWORKS)


def contract_daily_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return valid stations and their neighbourhoods from each network's last poll of each day."""
    warehouse = Warehouse.scratch(spark)
    snapshots = read_raw(spark, source_dir, "station_snapshots")
    jobs.build_stations(warehouse, snapshots, read_raw(spark, source_dir, "barrios"))
    return warehouse.read(STATIONS.target).select(*STATIONS.names)


def contract_station_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return available bikes and docks per station and poll, excluding negative counts."""
    return _build_contract_table(Warehouse.scratch(spark), source_dir, AVAILABILITY)


def contract_rule_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per record and violated rule across the three silver bike tables."""
    warehouse = Warehouse.scratch(spark)
    jobs.run(
        warehouse,
        _read_snapshots(spark, source_dir),
        _read_contract_source(spark, source_dir, NETWORKS),
    )
    return warehouse.read(QUARANTINE).select(
        "target_table", "rule_name", "entity_id", "ts", "ds", "record"
    )


def contract_key_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit every primary key, foreign key and check constraint in the bike contracts."""

    def stage_valid_rows(contract: Contract) -> tuple[str, DataFrame]:
        return contract.table, stage(
            silver.rows_of(contract, _read_contract_source(spark, source_dir, contract))
        )

    build_tasks = [
        partial(stage_valid_rows, contract)
        for contract in (NETWORKS, STATIONS, AVAILABILITY)
    ]
    bronze = {SNAPSHOTS.table: read_raw(spark, source_dir, "station_snapshots")}
    return jobs.audit_integrity(bronze | dict(run_concurrently(spark, *build_tasks)))


def contract_table_build(
    spark: SparkSession, source_dir: str, contracts: Sequence[Contract] = BIKE_CONTRACTS
) -> DataFrame:
    """Build silver and gold tables from contracts alone; report daily row and violation counts."""
    return build_from_folder(Warehouse.scratch(spark), contracts, source_dir)
