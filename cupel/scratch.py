"""Materialize intermediate results so they survive executor loss.

All data is stored under the shared directory configured by `spark.checkpoint.dir`.
"""

import tempfile
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cupel.paths import StoragePath
from cupel.session import is_local

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def _create_temp_dir(spark: SparkSession, parent_dir: str, prefix: str) -> str:
    temp_dir = f"{parent_dir.rstrip('/')}/{prefix}-{uuid4().hex}"
    StoragePath(spark, temp_dir).create_temporary_folder()
    return temp_dir


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
    if sc.getCheckpointDir() is None:
        if not (shared_dir or is_local(sc.master)):
            raise RuntimeError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(
            shared_dir or _create_temp_dir(spark, tempfile.gettempdir(), "cupel")
        )
    return shared_dir or sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty subdirectory of the shared directory, kept until the application ends."""
    return _create_temp_dir(spark, get_shared_dir(spark), prefix)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` once, for results that several downstream steps read in full."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize `df` as Parquet and read it back.

    Unlike a checkpoint, this allows column pruning and gives Spark accurate size statistics. Use it
    to prepare the small side of a skewed join: below the broadcast threshold it is broadcast, and
    above it both sides are plain shuffles, which is the only plan shape in which adaptive query
    execution splits a skewed partition.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'stage')}/rows"
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
