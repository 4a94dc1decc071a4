"""Full-refresh jobs for the gold zone tables. Contracts define each table's schema and key."""

from pyspark.sql import DataFrame

from cupel.contracts import Contract, bundled_contract
from cupel.contracts.rows import conform
from cupel.plans.networks.silver import AVAILABILITY, STATIONS
from cupel.plans.zones import gold
from cupel.quality.integrity import audit_contracts
from cupel.session import run_concurrently
from cupel.warehouse import Warehouse

DIM_TIME = bundled_contract("dim_time")
DIM_ZONE = bundled_contract("dim_zona")
DIM_STATION = bundled_contract("dim_estacion")
OCCUPANCY = bundled_contract("fact_ocupacion")
CURRENT = bundled_contract("fact_estado_actual")


def _replace(warehouse: Warehouse, contract: Contract, df: DataFrame) -> None:
    warehouse.replace(contract.target, conform(df, contract))


def build_dimensions(warehouse: Warehouse, daily_stations_df: DataFrame) -> None:
    run_concurrently(
        warehouse.spark,
        lambda: _replace(
            warehouse, DIM_ZONE, gold.build_zone_dimension(daily_stations_df)
        ),
        lambda: _replace(
            warehouse, DIM_STATION, gold.build_station_dimension(daily_stations_df)
        ),
    )


def build_occupancy(
    warehouse: Warehouse, availability_df: DataFrame, stations_df: DataFrame
) -> None:
    run_concurrently(
        warehouse.spark,
        lambda: _replace(
            warehouse, DIM_TIME, gold.build_time_dimension(availability_df)
        ),
        lambda: _replace(
            warehouse,
            OCCUPANCY,
            gold.build_hourly_occupancy(availability_df, stations_df),
        ),
    )


def build_current_state(warehouse: Warehouse, availability_df: DataFrame) -> None:
    _replace(warehouse, CURRENT, gold.current_roles(availability_df))


def run(warehouse: Warehouse) -> None:
    """Rebuild the entire star schema from the silver station and availability tables."""
    build_dimensions(warehouse, warehouse.read(STATIONS.target))
    availability_df = warehouse.read(AVAILABILITY.target)
    run_concurrently(
        warehouse.spark,
        lambda: build_occupancy(
            warehouse, availability_df, warehouse.read(DIM_STATION.target)
        ),
        lambda: build_current_state(warehouse, availability_df),
    )


def audit_integrity(warehouse: Warehouse) -> DataFrame:
    """Check the primary and foreign keys of the stored star schema."""
    contracts = [DIM_TIME, DIM_ZONE, DIM_STATION, OCCUPANCY, CURRENT]
    return audit_contracts(
        contracts,
        {contract.table: warehouse.read(contract.target) for contract in contracts},
    )
