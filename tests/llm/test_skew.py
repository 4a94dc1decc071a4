from pyspark.sql import functions as F

from cupel.llm.skew import skew_aware_lookup, running_sum_in_hash_order
from cupel.scratch import stage
from tests.helpers import assert_rows

NO_SKEW_MITIGATION_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "24",
}


def max_partition_rows(df):
    return max(row[1] for row in df.groupBy(F.spark_partition_id()).count().collect())


def test_lookup_spreads_hot_null_key_across_partitions(spark, settings):
    settings(NO_SKEW_MITIGATION_SETTINGS)
    df = spark.range(6000).withColumn(
        "key", F.when(F.col("id") % 2 == 1, F.col("id") % 500)
    )
    lookup_df = (
        df.filter("key IS DISTINCT FROM 1")
        .groupBy("key")
        .agg(F.count("*").alias("load"))
    )
    result_df = skew_aware_lookup(
        df, "key", stage(lookup_df.withColumn("value", F.col("load"))), "copies", "id"
    )

    expected_counts = [(None, 12), (12, 2988), (3000, 3000)]
    assert_rows(result_df.groupBy("copies").count(), expected_counts)
    assert max_partition_rows(result_df.filter("copies IS NULL OR copies > 0")) < 1500


def test_running_sum_is_independent_of_partition_count(spark, settings):
    df = spark.range(300).selectExpr("id % 2 AS key", "xxhash64(id) AS draw", "id")
    expected, sums = [], [0, 0]
    for key, hash_value, value in df.orderBy("draw").collect():
        expected.append((key, hash_value, value, sums[key]))
        sums[key] += value
    for num_partitions in ("1", "24"):
        settings({"spark.sql.shuffle.partitions": num_partitions})
        assert_rows(
            running_sum_in_hash_order(df, "key", ["draw"], F.col("id"), "before"),
            expected,
        )
