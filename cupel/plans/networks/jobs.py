"""Jobs that ingest the network directory and build and audit the silver bike tables."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame

from cupel.contracts.tables import (
    BuildReport,
    build_table,
    evaluate,
    select_source,
    write_table,
)
from cupel.functions.dates import date_of
from cupel.plans.networks import directory, neighbourhoods
from cupel.plans.networks.silver import (
    AVAILABILITY,
    NETWORKS,
    POSITION_LOOKUP,
    SNAPSHOTS,
    STATIONS,
)
from cupel.quality.integrity import audit_contracts
from cupel.scratch import checkpoint
from cupel.session import run_concurrently
from cupel.warehouse import Partitions, Table, Warehouse, insert_new

DIRECTORY = Table("bronze.network_directory", ("network_id", "ts"), ("ts",))
REQUEST_LOG = Table("bronze.bike_responses", ("response_id",), ("ds",))
ASSIGNMENTS = Table("silver.station_barrios", file_format="csv")
POSITIONS = Table(POSITION_LOOKUP, tuple(neighbourhoods.POSITION_COLUMNS))


def ingest_directory(warehouse: Warehouse, responses: DataFrame) -> None:
    """Overwrite the directory partition of each run with successful pages, and log all requests."""
    run_partitions = None
    if warehouse.has_rows(DIRECTORY):
        run_partitions = Partitions.of(
            DIRECTORY, directory.filter_successful_pages(responses)
        )
    networks = directory.parse_networks(responses)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace_partitions(DIRECTORY, networks, run_partitions),
        lambda: insert_new(
            warehouse, REQUEST_LOG, responses.withColumn("ds", date_of("ts"))
        ),
    )


def publish_assignments(
    warehouse: Warehouse, snapshots: DataFrame, barrios: DataFrame
) -> None:
    """Overwrite the station-to-neighbourhood CSV lookup."""
    warehouse.replace(
        ASSIGNMENTS, neighbourhoods.assign_neighbourhoods(snapshots, barrios)
    )


def build_stations(
    warehouse: Warehouse,
    snapshots: DataFrame,
    barrios: DataFrame | None = None,
    partition_filter: Column | None = None,
    as_of: datetime | None = None,
) -> BuildReport:
    """Refresh the neighbourhood lookup if `barrios` is given, then build the daily stations."""
    closing_polls = select_source(STATIONS, snapshots, partition_filter, as_of)
    if barrios is not None:
        closing_polls = checkpoint(closing_polls)
        warehouse.replace(
            POSITIONS, neighbourhoods.build_position_lookup(closing_polls, barrios)
        )
    lookups = {POSITIONS.name: warehouse.read_if_exists(POSITIONS)}
    return write_table(
        warehouse,
        STATIONS,
        evaluate(STATIONS, closing_polls, lookups),
        partition_filter,
    )


def run(
    warehouse: Warehouse,
    snapshots: DataFrame,
    networks: DataFrame,
    barrios: DataFrame | None = None,
    partition_filter: Column | None = None,
    as_of: datetime | None = None,
) -> list[BuildReport]:
    """Build the three silver tables as of `as_of`. `partition_filter` is a predicate on `ds`."""
    inputs = {SNAPSHOTS.table: snapshots, NETWORKS.source.table: networks}
    return run_concurrently(
        warehouse.spark,
        lambda: build_table(warehouse, NETWORKS, inputs, partition_filter, as_of),
        lambda: build_stations(warehouse, snapshots, barrios, partition_filter, as_of),
        lambda: build_table(warehouse, AVAILABILITY, inputs, partition_filter, as_of),
    )


def audit_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check every key and constraint of the bronze readings and the three silver tables."""
    return audit_contracts([SNAPSHOTS, NETWORKS, STATIONS, AVAILABILITY], tables)
