"""Synthetic raw sales for trying the sales pipeline before a point-of-sale system is connected."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.dates import date_literal, start_of_day

PRODUCTS = ("Cuaderno", "Lapicera", "Mochila", "Regla", "Tijera")
BRANCHES = ("Centro", "Norte", "Sur", "Este", "Oeste")
START_DATE = date(2023, 1, 1)


def generate_synthetic_sales(
    spark: SparkSession, num_rows: int = 1000, seed: int = 42
) -> DataFrame:
    """Generate a year of sales in the `ventas_raw` schema, with deliberate data quality issues.

    Every 50th product is lowercase and every 100th price is null. Values are derived from hashes
    of the row id and the seed, so they are deterministic regardless of partitioning.
    """

    def random_int(salt: str, low: int, high: int) -> Column:
        hashed = F.xxhash64("id", F.lit(salt), F.lit(seed))
        return (F.pmod(hashed, F.lit(high - low + 1)) + low).cast("int")

    def random_choice(salt: str, choices: Sequence[str]) -> Column:
        return F.get(F.lit(list(choices)), random_int(salt, 0, len(choices) - 1))

    row_id = F.col("id")
    product = random_choice("producto", PRODUCTS)
    price = (random_int("precio", 50_000, 450_000) / 100).cast("decimal(13,2)")
    quantity = random_int("cantidad", 1, 14)
    sale_date = F.date_add(date_literal(START_DATE), random_int("fecha", 0, 364))
    return spark.range(num_rows).select(
        (row_id + 1).alias("venta_id"),
        random_int("cliente_id", 1000, 1999).cast("bigint").alias("cliente_id"),
        F.when(row_id % 50 == 0, F.lower(product)).otherwise(product).alias("producto"),
        random_choice("sucursal", BRANCHES).alias("sucursal"),
        F.when(row_id % 100 != 0, price.cast("string")).alias("precio"),
        quantity.cast("string").alias("cantidad"),
        (price * quantity).cast("string").alias("total"),
        sale_date.cast("string").alias("fecha"),
        F.lit(None).cast("string").alias("cliente_email"),
        start_of_day(F.date_add(sale_date, 1)).alias("ingested_at"),
    )
