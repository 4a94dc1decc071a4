"""Customer table definitions and load jobs.

The change log and both dimensions are partitioned by a hash bucket of the customer key, so a batch
reads and rewrites only the buckets that contain its customers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.plans.customers import dimensions, features
from cupel.plans.sales import silver as sales
from cupel.quality import integrity
from cupel.scratch import stage
from cupel.warehouse import Table, Warehouse, replace_matching, upsert
from cupel.warehouse.merges import build_partition_filter, null_safe_filter_join

HISTORY = dimensions.CONTRACT.history
CUSTOMER_KEY = list(HISTORY.business_key)
# Part of the storage layout: changing this value requires rebuilding existing tables.
NUM_BUCKETS = 32

CHANGE_LOG = dimensions.CONTRACT.target
VERSIONS = Table(
    "gold.dim_cliente_historia", (*CUSTOMER_KEY, "version"), CHANGE_LOG.partition_by
)
CURRENT = Table("gold.dim_cliente", tuple(CUSTOMER_KEY), CHANGE_LOG.partition_by)
FEATURES = Table("gold.abt_clientes_features", tuple(CUSTOMER_KEY))
SEGMENTS = Table("gold.abt_clientes", tuple(CUSTOMER_KEY))
CHURN = Table("gold.abt_churn", tuple(CUSTOMER_KEY))


def _with_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "bucket", F.pmod(F.xxhash64(*CUSTOMER_KEY), F.lit(NUM_BUCKETS)).cast("int")
    )


def update_change_log(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Upsert a batch into the change log and return the full log for the affected customers.

    No-op records are retained because a late-arriving record may be ordered just before one,
    turning it into a real change.
    """
    is_initial_load = not warehouse.has_rows(CHANGE_LOG)
    records = _with_bucket(dimensions.build_change_log(batch))
    upsert(warehouse, CHANGE_LOG, records, prefer=[F.desc(HISTORY.sequence)])
    if is_initial_load:
        return warehouse.read(CHANGE_LOG)
    change_log = warehouse.read(CHANGE_LOG, build_partition_filter(records, ["bucket"]))
    return null_safe_filter_join(change_log, records, CUSTOMER_KEY, "left_semi")


def merge_versions(warehouse: Warehouse, change_log: DataFrame) -> None:
    """Rebuild the SCD Type 2 history for customers in `change_log`, leaving others unchanged."""
    bucket_filter = (
        build_partition_filter(change_log, ["bucket"])
        if warehouse.has_rows(VERSIONS)
        else None
    )
    versions = _with_bucket(dimensions.build_customer_versions(change_log))
    replace_matching(warehouse, VERSIONS, versions, CUSTOMER_KEY, within=bucket_filter)
    by_customer = warehouse.read(VERSIONS, bucket_filter).groupBy(*CUSTOMER_KEY)
    active_counts = by_customer.agg(F.count_if("version_activa").alias("active"))
    integrity.assert_audits_pass(
        {
            "one_active_version": integrity.count_check_violations(
                active_counts, F.col("active") == 1
            )
        }
    )


def merge_current(warehouse: Warehouse, change_log: DataFrame) -> None:
    current_customers = _with_bucket(dimensions.get_current_customers(change_log))
    upsert(warehouse, CURRENT, current_customers, prefer=[F.desc(HISTORY.effective_at)])


def build_features(
    warehouse: Warehouse, branch_sales: DataFrame, as_of: Column
) -> None:
    warehouse.replace(FEATURES, features.build_modelling_features(branch_sales, as_of))


def build_segments(
    warehouse: Warehouse, accepted_sales: DataFrame, as_of: Column
) -> None:
    """Overwrite the segment table from materialized accepted sales and check for missing buyers."""
    warehouse.replace(SEGMENTS, features.build_value_segments(accepted_sales, as_of))
    orphan_count = integrity.count_orphans(
        accepted_sales, CUSTOMER_KEY, warehouse.read(SEGMENTS)
    )
    integrity.assert_audits_pass({"every_buyer_has_a_segment": orphan_count})


def build_churn(
    warehouse: Warehouse, customers: DataFrame, accepted_sales: DataFrame, as_of: Column
) -> None:
    warehouse.replace(
        CHURN, features.build_churn_table(customers, accepted_sales, as_of)
    )


def run(warehouse: Warehouse, raw_customers: DataFrame, raw_sales: DataFrame) -> None:
    """Merge customer records into both dimensions and rebuild the analytical base tables."""
    change_log = update_change_log(warehouse, raw_customers)
    merge_versions(warehouse, change_log)
    merge_current(warehouse, change_log)
    accepted_sales = stage(sales.accepted_sales(raw_sales))
    as_of = sales.get_last_load_date(raw_sales)
    build_features(warehouse, sales.branch_sales(raw_sales), as_of)
    build_segments(warehouse, accepted_sales, as_of)
    build_churn(
        warehouse, warehouse.read(CURRENT).drop("bucket"), accepted_sales, as_of
    )
