"""Silver sales transforms: lenient cleaning with flags, contract validation and branch sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.contracts import bundled_contract, rows
from cupel.functions.columns import or_else
from cupel.functions.dates import MIXED_DATE_FORMATS, date_of, parse_date
from cupel.functions.numbers import parse_decimal, read_whole_number
from cupel.functions.text import title_case, trim_to_null

CONTRACT = bundled_contract("ventas")
REVISED_CONTRACT = bundled_contract("ventas_v2")


def parse_money(column: str) -> Column:
    return parse_decimal(column, 13, 4)


def amount() -> Column:
    """Return the exact sale amount: price times quantity."""
    return F.col("precio") * F.col("cantidad")


def get_last_load_date(raw: DataFrame) -> Column:
    """Return the latest load date, used as the reference date for recency."""
    return raw.agg(date_of(F.max("ingested_at"))).scalar()


def typed_sales(raw: DataFrame) -> DataFrame:
    """Parse price, quantity and date where possible. A missing quantity defaults to 1."""
    quantity = F.when(trim_to_null("cantidad").isNull(), 1).otherwise(
        read_whole_number("cantidad")
    )
    return raw.withColumns(
        {
            "precio": parse_money("precio"),
            "cantidad": quantity,
            "fecha": parse_date(F.trim("fecha"), MIXED_DATE_FORMATS),
        }
    )


def clean_sales(raw: DataFrame) -> DataFrame:
    """Normalise sales and flag unparseable prices and dates, without dropping any rows."""
    has_price = F.col("precio").isNotNull()
    has_date = F.col("fecha").isNotNull()
    return typed_sales(raw).select(
        "venta_id",
        "cliente_id",
        or_else(title_case(F.trim("producto")), "Desconocido").alias("producto"),
        "precio",
        "cantidad",
        "fecha",
        or_else(F.lower(F.trim("cliente_email")), "").alias("cliente_email"),
        has_price.alias("calidad_precio"),
        has_date.alias("calidad_fecha"),
        (has_price & has_date).alias("registro_valido"),
    )


def accepted_sales(raw: DataFrame) -> DataFrame:
    """Return the sales that pass validation, parsed to the contract's schema."""
    return rows.split(raw, CONTRACT).accepted.select(*CONTRACT.names)


def branch_sales(raw: DataFrame) -> DataFrame:
    """Upper-case product and branch and compute `monto`, treating a null price as zero."""
    return typed_sales(raw).select(
        "venta_id",
        "cliente_id",
        F.upper(trim_to_null("producto")).alias("producto"),
        F.upper(trim_to_null("sucursal")).alias("sucursal"),
        "precio",
        "cantidad",
        "fecha",
        (
            F.coalesce("precio", F.lit(0).cast("decimal(13,4)")) * F.col("cantidad")
        ).alias("monto"),
    )
