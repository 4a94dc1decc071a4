"""Customer change log and the dimensions derived from it, as defined by the data contract."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.contracts import Contract, bundled_contract
from cupel.contracts.rows import parse_fields, validate_columns
from cupel.functions.columns import or_else
from cupel.functions.dates import start_of_day
from cupel.operators import history
from cupel.operators.asof import asof_join
from cupel.operators.ranking import latest_per_key
from cupel.plans.sales.silver import amount

CONTRACT = bundled_contract("clientes")
UNKNOWN = "SIN DATO"


def build_change_log(raw_df: DataFrame, contract: Contract = CONTRACT) -> DataFrame:
    """Return one cleaned record per customer and effective time, keeping the latest by sequence."""
    validate_columns(raw_df, contract)
    spec = contract.history
    deduplicated = latest_per_key(
        raw_df, [*spec.business_key, spec.effective_at], spec.sequence
    )
    return parse_fields(deduplicated, contract.columns).select(*contract.names)


def build_customer_versions(
    change_log: DataFrame, contract: Contract = CONTRACT
) -> DataFrame:
    """Build the SCD Type 2 dimension, with a new version whenever a tracked column changes."""
    spec = contract.history
    versions = history.build_scd2_history(
        change_log, spec.business_key, spec.effective_at, spec.tracked_columns
    )
    return versions.withColumn(
        "version", F.col("version").cast("int")
    ).withColumnsRenamed(
        {
            "valid_from": "fecha_inicio",
            "valid_to": "fecha_fin",
            "is_current": "version_activa",
        }
    )


def get_current_customers(
    change_log: DataFrame, contract: Contract = CONTRACT
) -> DataFrame:
    """Return each customer's latest record (SCD Type 1) and previous city (SCD Type 3)."""
    spec = contract.history
    current = history.get_current_records(
        change_log.select(*contract.names).drop(spec.sequence),
        spec.business_key,
        spec.effective_at,
        spec.remembered_columns,
    )
    return current.withColumnsRenamed(
        {
            "ciudad_previous": "ciudad_anterior",
            "ciudad_changed_at": "ciudad_cambiada_at",
        }
    )


def get_latest_records(raw_df: DataFrame, contract: Contract = CONTRACT) -> DataFrame:
    """Return each customer's latest record (SCD Type 1) in one shuffle, without any history."""
    spec = contract.history
    latest = latest_per_key(raw_df, spec.business_key, spec.effective_at, spec.sequence)
    return parse_fields(latest, contract.columns)


def revenue_by_version(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Aggregate monthly revenue by customer country and segment as of the start of the sale day."""
    # Pre-aggregate by day so the walk-in customer is joined once per day instead of once per sale.
    daily_sales = sales.groupBy("cliente_id", start_of_day("fecha").alias("fecha")).agg(
        F.count("*").alias("ventas"), F.sum(amount()).alias("monto")
    )
    customer_history = versions.select("cliente_id", "fecha_inicio", "pais", "segmento")
    return (
        asof_join(
            daily_sales, customer_history, "fecha", "fecha_inicio", ["cliente_id"]
        )
        .groupBy(
            F.year("fecha").alias("anio"),
            F.month("fecha").alias("mes"),
            or_else("pais", UNKNOWN).alias("pais"),
            or_else("segmento", UNKNOWN).alias("segmento"),
        )
        .agg(
            F.sum("ventas").alias("ventas"),
            F.count_distinct("cliente_id").alias("clientes"),
            F.sum("monto").cast("decimal(34,4)").alias("monto_total"),
        )
    )
