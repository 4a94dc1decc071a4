"""Reproducible training and scoring of binary classifiers on a 0/1 `label` column."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, Self
from uuid import uuid4

from pyspark.ml import PipelineModel, classification
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.ml.splits import SEED

BASELINE = "baseline"
# Estimator class and hyperparameters for each model type.
MODEL_TYPES: dict[str, tuple[type, dict[str, Any]]] = {
    "logistic_regression": (classification.LogisticRegression, {"maxIter": 1000}),
    "decision_tree": (
        classification.DecisionTreeClassifier,
        {"maxDepth": 4, "maxBins": 64, "seed": SEED},
    ),
    "random_forest": (
        classification.RandomForestClassifier,
        {
            "numTrees": 100,
            "maxDepth": 6,
            "maxBins": 64,
            "featureSubsetStrategy": "0.5",
            "seed": SEED,
        },
    ),
    "gradient_boosting": (
        classification.GBTClassifier,
        {"maxIter": 20, "maxDepth": 3, "maxBins": 64, "seed": SEED},
    ),
}
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class Classifier:
    """A fitted model and its training parameters."""

    kind: str
    model: PipelineModel
    settings: Mapping[str, Any] = field(default_factory=dict)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the positive-class `probability` and a `prediction` that is 1 if it exceeds 0.5."""
        scored = self.model.transform(df)
        if "_share" in scored.columns:
            probability = F.col("_share")
        else:
            probability = vector_to_array("probability")[1]
        return scored.select(*df.columns, probability.alias("probability")).withColumn(
            "prediction", (F.col("probability") > 0.5).cast("int")
        )

    def importances(self) -> list[float] | None:
        """Return impurity-based feature importances, or None if the model is not tree-based."""
        importances = getattr(self.model.stages[-1], "featureImportances", None)
        return None if importances is None else importances.toArray().tolist()


@dataclass(frozen=True)
class TrainingSet:
    rows: DataFrame
    features: Sequence[str]
    size: int
    positives: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], features: Sequence[str]) -> Self:
        """Build a training set whose partitioning and order depend only on the keys and row count.

        MLlib samples per partition and in row order, so a seed alone does not make training
        reproducible.
        """
        size, positives = df.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
        # Every partition sends statistics for every tree node, so scale the partition count slowly:
        # 1 for a thousand rows, 32 for a million, about 1000 for a billion.
        num_partitions = max(math.ceil(math.sqrt(size) / 32), 1)
        partitioned = df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
        label = (
            F.col("label").cast("double").alias("label", metadata=BINARY_LABEL_METADATA)
        )
        return cls(
            _copy_to_new_session(partitioned.select(*features, label)),
            features,
            size,
            positives,
        )

    @property
    def majority(self) -> int:
        """The majority class label, or 0 on a tie."""
        return int(2 * self.positives > self.size)

    def fit(self, model_type: str) -> Classifier:
        """Fit one of the `MODEL_TYPES`, or `BASELINE`, which always predicts the majority class.

        Every model type falls back to the baseline if the data has fewer than two classes.
        """
        if model_type == BASELINE or self.positives in (0, self.size):
            positive_rate = self.positives / max(self.size, 1)
            constant_model = SQLTransformer(
                statement=f"SELECT *, double({positive_rate}) _share FROM __THIS__"
            )
            return Classifier(model_type, PipelineModel([constant_model]))
        estimator_cls, params = MODEL_TYPES[model_type]
        assembler = VectorAssembler(inputCols=list(self.features), outputCol="features")
        model = estimator_cls(**params).fit(assembler.transform(self.rows))
        return Classifier(model_type, PipelineModel([assembler, model]), params)


def _copy_to_new_session(df: DataFrame) -> DataFrame:
    """Rebind the DataFrame to a new SparkSession.

    A fitted model references its training session, which is serialised with it to the executors.
    In Spark 4.1, a session is no longer serialisable once it has run a write with observed metrics.
    """
    spark = df.sparkSession
    view = f"training_{uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return spark.newSession().table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)
