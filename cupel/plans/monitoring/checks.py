"""Checks that know what the sales and the station readings mean."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import alias_columns
from cupel.functions.dates import date_literal, date_of, seconds_between, time_literal
from cupel.functions.numbers import percent, read_integer
from cupel.functions.payloads import parse_json
from cupel.plans.sales.silver import amount, parse_money, typed_sales
from cupel.quality.integrity import count_orphans
from cupel.quality.scores import ScoredCheck, evaluate_checks

# The least acceptable percentage of each dimension; for freshness, the greatest age in hours.
THRESHOLDS = {
    "completeness": 95,
    "uniqueness": 100,
    "validity": 100,
    "consistency": 98,
    "accuracy": 99,
    "freshness": 24,
}
MIN_SALE_DATE = date(2020, 1, 1)

# 2**14 registers put a distinct count within about 0.8%; 1000 puts a rank within 0.1%.
HLL_PRECISION_BITS = 14
PERCENTILE_ACCURACY = 1000


def score_sales_quality(
    raw_sales: DataFrame,
    customers: DataFrame,
    as_of: datetime,
    thresholds: Mapping[str, float] = THRESHOLDS,
) -> DataFrame:
    """Score raw sales on the six dimensions of quality, one row each."""
    now = time_literal(as_of)
    date_is_plausible = F.col("fecha").between(
        date_literal(MIN_SALE_DATE), date_of(now)
    )
    total_is_right = parse_money("total") == amount()
    age = seconds_between(F.max("ingested_at"), now)
    measures = typed_sales(raw_sales).agg(
        F.count("*").alias("rows"),
        F.count("cliente_id").alias("with_customer"),
        F.count_if(date_is_plausible).alias("dated"),
        percent(F.count_if(total_is_right), F.count(total_is_right)).alias("accuracy"),
        (age.cast("double") / 3600).alias("hours"),
    )
    distinct_ids = raw_sales.agg(F.count_distinct("venta_id")).scalar()
    unknown = (
        count_orphans(raw_sales, ["cliente_id"], customers)
        .select("violations")
        .scalar()
    )
    scores = {
        "completeness": percent("with_customer", "rows"),
        "uniqueness": percent(distinct_ids, "rows"),
        "validity": percent("dated", "rows"),
        "consistency": percent(F.col("with_customer") - unknown, "with_customer"),
        "accuracy": F.col("accuracy"),
        "freshness": F.col("hours"),
    }
    limits = {**THRESHOLDS, **thresholds}
    checks = [
        ScoredCheck(name, F.col(name), limits[name], name == "freshness")
        for name in scores
    ]
    return evaluate_checks(measures.select(*alias_columns(scores)), checks)


def compute_approx_network_stats(snapshots: DataFrame) -> DataFrame:
    """Per network, estimated distinct stations and polls and percentiles of the free bikes.

    Sketches have a fixed size and merge, so only they are shuffled, not the readings.
    """
    bikes = read_integer("payload.free_bikes")
    points = {"free_p05": 0.05, "free_p50": 0.5, "free_p95": 0.95}
    sketched = (
        snapshots.withColumn(
            "payload", parse_json("station_payload", "free_bikes string")
        )
        .select("network_id", "station_id", "ingested_at", bikes.alias("bikes"))
        .groupBy("network_id")
        .agg(
            F.count("*").alias("readings"),
            F.hll_sketch_agg(F.xxhash64("station_id"), HLL_PRECISION_BITS).alias(
                "stations"
            ),
            F.hll_sketch_agg(F.xxhash64("ingested_at"), HLL_PRECISION_BITS).alias(
                "snapshots"
            ),
            F.percentile_approx(
                "bikes", list(points.values()), PERCENTILE_ACCURACY
            ).alias("bikes"),
        )
    )
    return sketched.select(
        "network_id",
        "readings",
        *[
            F.hll_sketch_estimate(name).alias(name)
            for name in ("stations", "snapshots")
        ],
        *[F.get("bikes", index).alias(name) for index, name in enumerate(points)],
    )
