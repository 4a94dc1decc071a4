"""Build the silver bike tables as DataFrames, as defined by their contracts."""

from pyspark.sql import DataFrame

from cupel.contracts import Contract, bundled_contract
from cupel.contracts.tables import evaluate, get_valid_rows, select_source
from cupel.plans.networks.neighbourhoods import build_position_lookup
from cupel.scratch import checkpoint, stage

SNAPSHOTS = bundled_contract("station_snapshots")
NETWORKS = bundled_contract("networks")
STATIONS = bundled_contract("stations")
AVAILABILITY = bundled_contract("station_availability")
REQUESTS = bundled_contract("requests")
CLOSINGS = bundled_contract("station_closings")
POSITION_LOOKUP = "silver.position_barrios"


def rows_of(contract: Contract, source: DataFrame) -> DataFrame:
    """Return the rows that pass the contract, without applying its optional lookups."""
    return get_valid_rows(contract, evaluate(contract, select_source(contract, source)))


def build_stations_with_neighbourhoods(
    snapshots: DataFrame, barrios: DataFrame
) -> DataFrame:
    closing_polls = checkpoint(select_source(STATIONS, snapshots))
    lookups = {POSITION_LOOKUP: stage(build_position_lookup(closing_polls, barrios))}
    return get_valid_rows(STATIONS, evaluate(STATIONS, closing_polls, lookups))
