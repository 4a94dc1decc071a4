"""Helpers for measuring task counts, shuffle and spill from Spark's stage metrics."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    tasks: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    spilled_bytes: int = 0


def _iter_jobs(spark: SparkSession) -> Iterator:
    """Yield the jobs in Spark's status store, newest first."""
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty(60_000)
    jobs = jvm_context.statusStore().jobsList(None).iterator()
    while jobs.hasNext():
        yield jobs.next()


@contextmanager
def measured(spark: SparkSession) -> Iterator[JobMetrics]:
    """Aggregate metrics for all stages run inside the block. The result is populated on exit."""
    metrics = JobMetrics()
    last_job_id = next((job.jobId() for job in _iter_jobs(spark)), -1)
    yield metrics
    sc = spark.sparkContext
    jobs = takewhile(lambda job: job.jobId() > last_job_id, _iter_jobs(spark))
    stage_ids = {
        int(stage_id)
        for job in jobs
        for stage_id in job.stageIds().mkString(" ").split()
    }
    # Ignore stages that are no longer in the status store; Spark evicts skipped stages first.
    for stage_id in filter(sc.statusTracker().getStageInfo, stage_ids):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.tasks += stage.numCompleteTasks()
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        metrics.spilled_bytes += stage.diskBytesSpilled()


@contextmanager
def little_memory(spark: SparkSession) -> Iterator[None]:
    """Force every sort to spill after a few rows, simulating a large table."""
    conf = spark.sparkContext._jsc.sc().conf()
    config_key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    conf.set(config_key, "25")
    try:
        yield
    finally:
        conf.remove(config_key)
