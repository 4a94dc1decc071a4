"""End-to-end flows that load each domain from a directory of raw tables to a persistent warehouse.

These are the scheduler entry points. Each is idempotent and safe to rerun after an interruption.
The `landing`, `market`, `weather`, `fx`, `stations` and `bike_answers` flows merge incrementally,
so their source directory only needs the new batches. `zones` overwrites the dates in its input;
`sales` and the analytical base tables in `customers` are fully rebuilt from all sales.
"""

from collections.abc import Callable
from datetime import timedelta

from cupel.plans.customers import jobs as customer_jobs
from cupel.plans.fx import jobs as fx_jobs
from cupel.plans.landing import jobs as landing_jobs
from cupel.plans.market import jobs as market_jobs
from cupel.plans.networks import jobs as network_jobs
from cupel.plans.sales import jobs as sales_jobs
from cupel.plans.stations import jobs as station_jobs
from cupel.plans.weather import jobs as weather_jobs
from cupel.plans.zones import jobs as zone_jobs
from cupel.sources.raw import read_payloads, read_raw, read_raw_if_exists
from cupel.warehouse import Warehouse


def sales(warehouse: Warehouse, source_dir: str) -> None:
    """Clean and validate raw sales into silver, then build the branch and product star schemas."""
    sales_jobs.run(warehouse, read_raw(warehouse.spark, source_dir, "ventas_raw"))


def landing(warehouse: Warehouse, source_dir: str) -> None:
    """Run file and row checks on landed sales files and load a separate product star schema."""
    landing_jobs.run(warehouse, read_raw(warehouse.spark, source_dir, "landing_files"))


def customers(warehouse: Warehouse, source_dir: str) -> None:
    """Load both customer dimensions and rebuild the analytical base tables from sales."""
    tables = [
        read_raw(warehouse.spark, source_dir, name)
        for name in ("clientes_raw", "ventas_raw")
    ]
    customer_jobs.run(warehouse, *tables)


def market(warehouse: Warehouse, source_dir: str) -> None:
    """Load API responses and any earlier snapshots into the market star schema and coin table."""
    spark = warehouse.spark
    market_jobs.run(
        warehouse,
        read_payloads(spark, source_dir, "market_responses"),
        read_raw_if_exists(spark, source_dir, "crypto_markets"),
        read_raw_if_exists(spark, source_dir, "global_market"),
    )


def weather(warehouse: Warehouse, source_dir: str) -> None:
    """Load weather API responses into the observation, forecast, fact, alert and summary tables."""
    weather_jobs.run(
        warehouse, read_payloads(warehouse.spark, source_dir, "weather_raw")
    )


def fx(warehouse: Warehouse, source_dir: str) -> None:
    """Load exchange-rate payloads into the cleaned rates table and the peso rate fact table."""
    fx_jobs.run(warehouse, read_payloads(warehouse.spark, source_dir, "fx_responses"))


def stations(
    warehouse: Warehouse, source_dir: str, lookback: timedelta = timedelta(0)
) -> None:
    """Load station snapshots into bronze, silver, dimension, live state and hourly fact tables."""
    snapshots = read_raw(warehouse.spark, source_dir, "station_snapshots")
    station_jobs.deliver(warehouse, snapshots, lookback=lookback)


def bike_answers(
    warehouse: Warehouse, source_dir: str, lookback: timedelta = timedelta(0)
) -> None:
    """Load bike API responses into the shared station tables, network directory and trace table."""
    responses = read_payloads(warehouse.spark, source_dir, "bike_responses")
    station_jobs.deliver(warehouse, responses=responses, lookback=lookback)
    network_jobs.ingest_directory(warehouse, responses)


def zones(warehouse: Warehouse, source_dir: str) -> None:
    """Load readings and networks into contract-driven silver and the neighbourhood star schema."""
    spark = warehouse.spark
    network_jobs.run(
        warehouse,
        read_payloads(spark, source_dir, "station_snapshots"),
        read_raw(spark, source_dir, "bike_networks"),
        read_raw_if_exists(spark, source_dir, "barrios"),
    )
    zone_jobs.run(warehouse)


# Flows that load incrementally from a watermark; `lookback` moves the cutoff earlier.
WATERMARKED_FLOWS = (stations, bike_answers)

FLOWS: dict[str, Callable[[Warehouse, str], None]] = {
    flow.__name__: flow
    for flow in (
        sales,
        landing,
        customers,
        market,
        weather,
        fx,
        stations,
        bike_answers,
        zones,
    )
}
