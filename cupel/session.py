"""Create a Spark session and run independent jobs on it concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These have to be set before Spark starts.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

CLUSTER_DEFAULTS = {
    # Start with enough shuffle partitions for tens of terabytes; AQE coalesces the small ones.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "16384",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Local inputs are only a few megabytes, so Spark's defaults would leave most cores idle.
LOCAL_DEFAULTS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for the library. If `master` is omitted, spark-submit's is used.

    Both `settings` and the cluster configuration override the defaults. The defaults only affect
    performance: every job returns the same rows in an untuned session.
    """
    builder = SparkSession.builder.appName("cupel").config(map=STARTUP_SETTINGS)
    spark = (
        (builder.master(master) if master else builder)
        .config(map=settings or {})
        .getOrCreate()
    )
    defaults = (
        LOCAL_DEFAULTS if is_local(spark.sparkContext.master) else CLUSTER_DEFAULTS
    )
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently and return their results in submission order.

    All jobs finish before the first failure is raised, so none is still writing when control
    returns to the caller.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
