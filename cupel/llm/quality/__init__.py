"""An interpretable document quality classifier based on lookup tables.

`features` extracts features from each full text. `additive` defines a generalised additive model
with pairwise interactions, which `boosting` fits to a bounded sample of labelled documents. Scoring
looks up each feature's bin in its table and sums the results, vectorised over a batch of documents.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.quality.additive import AdditiveModel
from cupel.llm.quality.boosting import BoostingSettings, fit_additive_model
from cupel.llm.quality.features import Features, measure
from cupel.llm.workers import apply_text_udf
from cupel.scratch import stage

MAX_EXAMPLES = 50_000
THRESHOLD = 0.5


def _extract_features(documents: DataFrame, text_column: str) -> Column:
    return apply_text_udf(documents, measure, "array<float>", text_column)


def _as_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(Features._fields))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    boosting: BoostingSettings = BoostingSettings(),
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> AdditiveModel:
    """Fit a binary classifier on documents labelled 0 or 1, using only text features.

    At most `max_examples` labelled documents are sampled by a seeded hash of their ids, which
    bounds both the id broadcast and the features collected to the driver. No text is shuffled.
    Other label values, null ids and labels with no matching document are ignored. Labels are
    deduplicated, and a document with both labels counts once for each. With no training examples,
    every score is 0.5.
    """
    texts = documents.select(id_column, text_column).toDF("id", "text")
    labels = labels.select(id_column, F.col(label_column).cast("double")).toDF(
        "id", "label"
    )
    sampled_labels = stage(
        labels.filter(F.col("label").isin(0, 1))
        .join(texts, "id", "left_semi")
        .distinct()
        .orderBy(F.xxhash64(F.lit(seed), "id"), "id", "label")
        .limit(max_examples)
    )
    examples = (
        texts.join(F.broadcast(sampled_labels), "id")
        .select("id", "label", _extract_features(texts, "text").alias("features"))
        .groupBy("id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by([("id", "ascending"), ("label", "ascending")])
    )
    features = _as_matrix(examples["features"].combine_chunks())
    return fit_additive_model(
        Features._fields, features, examples["label"].to_numpy(), boosting
    )


def _predict_probability(
    documents: DataFrame, model: AdditiveModel, text_column: str
) -> Column:
    def predict_batch(features: pa.Array) -> pa.Array:
        return pa.array(model.probability(_as_matrix(features)))

    return F.arrow_udf(predict_batch, "double")(
        _extract_features(documents, text_column)
    )


def score_quality(
    documents: DataFrame, model: AdditiveModel, text_column: str = "text"
) -> DataFrame:
    """Add a `quality_score` column with the predicted probability of label 1. Does not shuffle.

    Every row is scored: null text is treated as empty, and identical texts get identical scores.
    Texts are never truncated, and empty input returns no rows. An existing `quality_score` column
    is overwritten; all other columns are preserved.
    """
    return documents.withColumn(
        "quality_score", _predict_probability(documents, model, text_column)
    )


def filter_by_quality(
    documents: DataFrame,
    model: AdditiveModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose quality score is at least `threshold`, with columns unchanged."""
    return documents.filter(
        _predict_probability(documents, model, text_column) >= threshold
    )
