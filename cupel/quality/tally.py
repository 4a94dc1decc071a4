"""Collect row counts while a job runs, avoiding a second scan."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation

from cupel.functions.columns import alias_columns


class ObservedMetrics:
    """Aggregate metrics collected during the first action on `self.rows`.

    Use them only for run reports: a task retried after a shuffle failure may double-count rows.
    """

    def __init__(self, df: DataFrame, **aggregates: Column):
        self._observation = Observation()
        self._direct = df.agg(*alias_columns(aggregates))
        self.rows = df.observe(self._observation, *alias_columns(aggregates))

    def result(self) -> dict[str, int]:
        try:
            metrics = self._observation.get
        except Py4JJavaError:
            metrics = None
        # Spark loses the metrics of an empty stage pruned from the plan; compute those directly.
        return metrics or self._direct.first().asDict()
