"""Tests for physical plan properties that affect job scalability."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from cupel import Table
from cupel.operators.ranking import latest_per_key, top_rows
from cupel.plans.catalog.queries import star_quarter_revenue
from cupel.plans.fx import bronze as fx_bronze
from cupel.plans.fx import silver as fx_silver
from cupel.plans.networks import neighbourhoods
from cupel.plans.networks import silver as network_silver
from cupel.plans.stations import silver as station_silver
from cupel.plans.weather import silver as weather_silver
from cupel.scratch import stage
from cupel.sources.raw import read_raw
from cupel.warehouse.merges import build_partition_filter, null_safe_filter_join


@pytest.fixture
def plan_of(spark, capsys):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "table, transform",
    [
        ("station_snapshots", station_silver.station_status),
        ("station_snapshots", neighbourhoods.station_points),
        (
            "station_snapshots",
            lambda df: network_silver.rows_of(network_silver.AVAILABILITY, df),
        ),
        ("weather_raw", weather_silver.observations),
        ("weather_raw", weather_silver.latest_forecasts),
        ("weather_raw", weather_silver.hourly_forecasts),
    ],
)
def test_payload_is_parsed_once_before_single_shuffle(
    spark, small_dir, plan_of, table, transform
):
    plan = plan_of(transform(read_raw(spark, small_dir, table)))
    assert (plan.count("from_json("), plan.count("Exchange ")) == (1, 1)
    assert plan.index("Exchange ") < plan.index("from_json(")
    assert "Python" not in plan


def test_fx_plan_has_single_arrow_udf_evaluation(spark, small_dir, plan_of):
    validated_df = fx_bronze.validate_responses(
        read_raw(spark, small_dir, "fx_responses")
    )
    plan = plan_of(fx_silver.rates(fx_bronze.deduplicate_payloads(validated_df)))
    assert re.findall(r"\w+EvalPython", plan) == ["ArrowEvalPython"]


def test_rates_without_hashing_use_one_shuffle_and_no_python_udf(
    spark, small_dir, plan_of
):
    payloads_df = fx_bronze.parse_valid_payloads(
        read_raw(spark, small_dir, "fx_responses")
    )
    plan = plan_of(fx_silver.rates(payloads_df))
    assert plan.count("Exchange ") == 1 and "Python" not in plan and "sha2" not in plan


def test_latest_per_key_drops_duplicates_before_shuffle(spark, plan_of):
    df = spark.range(100).withColumn("key", F.col("id") % 3)
    plan = plan_of(latest_per_key(df, ["key"], "id"))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_top_rows_avoids_global_sort(spark, plan_of):
    plan = plan_of(top_rows(spark.range(100), [F.desc("id")], 3))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_spatial_join_uses_equi_join(spark, small_dir, plan_of):
    raw_dfs = [
        read_raw(spark, small_dir, name) for name in ("station_snapshots", "barrios")
    ]
    plan = plan_of(neighbourhoods.build_position_lookup(*raw_dfs))
    assert (
        "Join [_level" in plan and "NestedLoop" not in plan and "Cartesian" not in plan
    )


def test_star_query_pushes_down_filters_and_prunes_columns(spark, small_dir, plan_of):
    plan = plan_of(star_quarter_revenue(spark, small_dir))
    assert "GreaterThanOrEqual(o_orderdate,1997-01-01" in plan
    assert (
        "ReadSchema: struct<l_orderkey:bigint,l_partkey:bigint,l_extendedprice:double>"
        in plan
    )


def test_partition_filter_lists_only_batch_partitions(spark, warehouse):
    table = Table("silver.days", ("id", "ds"), ("ds",))
    df = spark.createDataFrame(
        [(day, date(2025, 1, day)) for day in (1, 2)], "id int, ds date"
    )
    warehouse.replace(table, df)
    stored_df = warehouse.read(
        table, build_partition_filter(df.filter("id = 2"), ["ds"])
    )
    assert [file.split("/")[-2] for file in stored_df.inputFiles()] == ["ds=2025-01-02"]


@pytest.mark.parametrize(
    "join",
    [
        lambda facts_df, keys_df: facts_df.join(
            stage(keys_df.distinct()), "key", "left"
        ),
        lambda facts_df, keys_df: null_safe_filter_join(
            facts_df, keys_df, ["key"], "left_anti"
        ),
    ],
    ids=["staged lookup", "key match"],
)
def test_aqe_splits_skewed_partition_when_broadcast_is_disabled(spark, plan_of, join):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    facts_df = session.range(40_000, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id"))
    )
    joined_df = join(facts_df, session.range(1000).toDF("key"))
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)
