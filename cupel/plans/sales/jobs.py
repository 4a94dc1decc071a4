"""Sales table definitions and the jobs that rebuild them. Every job is a full refresh."""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.contracts import Contract, rows
from cupel.operators.dimensions import (
    build_observed_calendar,
    build_surrogate_dimension,
)
from cupel.plans.sales import gold, silver
from cupel.quality import integrity
from cupel.quality.scores import ValidationCounts
from cupel.session import run_concurrently
from cupel.warehouse import Replacement, Table, Warehouse, with_lineage, without_lineage

SOURCE = "ventas_raw"

BRONZE = Table("bronze.ventas_raw")
CLEANED = Table("silver.ventas_limpias")
BRANCH_SALES = Table("silver.ventas_sucursal")
DIM_BRANCH = Table("gold.dim_sucursal", ("sucursal_id",))
DIM_DATE = Table("gold.dim_fecha_venta", ("fecha",))
# No rebalance needed: facts are numbered by date, so they reach the writer in partition order.
BRANCH_FACT = Table(
    "gold.fact_ventas_sucursal", ("fact_id",), ("mes_venta",), rebalance=False
)


class SalesTables(NamedTuple):
    """The silver, quarantine and product star schema tables for one sales feed."""

    accepted: Table
    quarantine: Table
    products: Table
    days: Table
    facts: Table

    @classmethod
    def of(cls, feed: str) -> Self:
        return cls(
            Table(f"silver.{feed}"),
            Table(f"silver.quarantine_{feed}"),
            Table(f"gold.dim_producto_{feed}", ("producto_id",)),
            Table(f"gold.dim_tiempo_{feed}", ("fecha_id",)),
            Table(f"gold.fact_{feed}"),
        )


POS_SALES = SalesTables.of(silver.CONTRACT.dataset)


def load_cleaned_sales(warehouse: Warehouse, raw: DataFrame) -> None:
    warehouse.replace(CLEANED, silver.clean_sales(raw))


def validate(
    warehouse: Warehouse,
    raw: DataFrame,
    source: str = SOURCE,
    tables: SalesTables = POS_SALES,
    contract: Contract = silver.CONTRACT,
    carried: Sequence[str] = (),
) -> ValidationCounts:
    """Split raw sales into silver and a quarantine table with raw values and all failure reasons.

    Both tables are replaced together. Silver keeps the contract's columns plus those in `carried`.
    """
    accepted, quarantined = rows.split(raw, contract)
    silver_sales = accepted.select(*contract.names, *carried)
    outputs = {tables.accepted: silver_sales, tables.quarantine: quarantined}
    counts = warehouse.replace_together(
        *[
            Replacement.whole(table, with_lineage(df, source, contract.version))
            for table, df in outputs.items()
        ]
    )
    return ValidationCounts(*counts).logged(tables.accepted.name)


def build_branch_star(warehouse: Warehouse, raw: DataFrame) -> None:
    """Load raw sales through bronze and silver into a star schema by branch and date."""
    warehouse.replace(BRONZE, with_lineage(raw, SOURCE))
    warehouse.replace(BRANCH_SALES, silver.branch_sales(warehouse.read(BRONZE)))
    sales = warehouse.read(BRANCH_SALES)
    date_dim = build_observed_calendar(sales, "fecha", "anio", "mes", "nombre_mes")

    def write_branch_dim_and_fact() -> None:
        warehouse.replace(
            DIM_BRANCH, build_surrogate_dimension(sales, "sucursal", "sucursal_id")
        )
        facts = gold.build_branch_fact(sales, warehouse.read(DIM_BRANCH))
        warehouse.replace(
            BRANCH_FACT, facts.withColumn("mes_venta", F.trunc("fecha", "month"))
        )

    run_concurrently(
        warehouse.spark,
        write_branch_dim_and_fact,
        lambda: warehouse.replace(DIM_DATE, date_dim),
    )


def build_product_star(
    warehouse: Warehouse, accepted: DataFrame, tables: SalesTables = POS_SALES
) -> None:
    """Build the product and date dimensions and the fact table from materialised accepted sales."""

    def write_product_dim_and_fact() -> None:
        warehouse.replace(
            tables.products,
            build_surrogate_dimension(accepted, "producto", "producto_id"),
        )
        products = warehouse.read(tables.products)
        warehouse.replace(tables.facts, gold.build_product_fact(accepted, products))

    def write_date_dim() -> None:
        attributes = ("fecha_id", "anio", "mes", "trimestre", "dia_semana")
        warehouse.replace(
            tables.days, build_observed_calendar(accepted, "fecha", *attributes)
        )

    run_concurrently(warehouse.spark, write_product_dim_and_fact, write_date_dim)


def load(
    warehouse: Warehouse, raw: DataFrame, contract: Contract = silver.CONTRACT
) -> None:
    """Load raw sales into bronze, silver and quarantine, then build the product star schema."""
    warehouse.replace(BRONZE, with_lineage(raw, SOURCE))
    validate(
        warehouse,
        without_lineage(warehouse.read(BRONZE)),
        BRONZE.name,
        contract=contract,
    )
    build_product_star(warehouse, warehouse.read(POS_SALES.accepted))


def reprocess(
    warehouse: Warehouse, old_contract: Contract, new_contract: Contract
) -> None:
    """Revalidate the bronze sales against `new_contract` and rebuild the downstream tables.

    Bronze is not modified. Every silver and quarantine row records its result under `old_contract`
    in `accepted_before` and `monto_before`. These columns are also derived from bronze alone, so
    the job is idempotent and safe to restart.
    """
    bronze = without_lineage(warehouse.read(BRONZE))
    is_accepted = F.col("reasons").isNull()
    annotated = rows.validate_rows(
        bronze.withColumn("delivered", F.struct("*")), old_contract
    ).select(
        "delivered.*",
        is_accepted.alias("accepted_before"),
        F.when(is_accepted, silver.amount()).alias("monto_before"),
    )
    passthrough_columns = ("ingested_at", "accepted_before", "monto_before")
    validate(
        warehouse,
        annotated,
        BRONZE.name,
        contract=new_contract,
        carried=passthrough_columns,
    )
    build_product_star(warehouse, warehouse.read(POS_SALES.accepted))
    if new_contract.unique:
        facts = warehouse.read(POS_SALES.facts)
        integrity.assert_audits_pass(
            {
                "unique_sales": integrity.count_duplicates(
                    facts, new_contract.unique.columns
                )
            }
        )


def run(warehouse: Warehouse, raw: DataFrame) -> None:
    """Rebuild every sales table from the raw sales."""
    load_cleaned_sales(warehouse, raw)
    build_branch_star(warehouse, raw)
    validate(warehouse, raw)
    build_product_star(warehouse, warehouse.read(POS_SALES.accepted))
