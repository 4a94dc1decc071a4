"""Generic and contract-validated landing datasets, and the landing-to-gold pipeline."""

from pyspark.sql import DataFrame

from cupel.plans.landing import reports
from cupel.plans.sales import jobs as sales
from cupel.plans.sales.silver import CONTRACT
from cupel.sources.files import read_landing_folder
from cupel.sources.landing import LandingDataset
from cupel.warehouse import Warehouse

# Accepts any readable file, regardless of format or dataset.
GENERIC_LANDING = LandingDataset("landed")
# Accepts only sales files that match the contract's schema.
SALES_LANDING = LandingDataset("ventas_landed", CONTRACT)
LANDED_SALES = sales.SalesTables.of(SALES_LANDING.dataset)


def run(
    warehouse: Warehouse, files: DataFrame, landing: LandingDataset = SALES_LANDING
) -> None:
    """Load new sales files, then rebuild silver and the product star schema from all of bronze.

    The same contract drives file-level and row-level validation. Bronze is deduplicated by file
    content and is the only input to later layers, so the run is idempotent and safe to restart.
    """
    landing.load(warehouse, files)
    records = landing.records(warehouse, CONTRACT.names)
    sales.validate(warehouse, records, landing.bronze.name, LANDED_SALES, CONTRACT)
    sales.build_product_star(
        warehouse, warehouse.read(LANDED_SALES.accepted), LANDED_SALES
    )


def reconcile_folder(
    warehouse: Warehouse, landing: LandingDataset, folder: str
) -> DataFrame:
    """Reconcile `folder` against the ledger and bronze table of `landing`, by landing date."""
    files = read_landing_folder(warehouse.spark, folder, content=False)
    stored_tables = map(warehouse.read, (landing.ledger, landing.bronze))
    return reports.daily_reconciliation(files, landing.owns_file(), *stored_tables)
