"""Customer churn prediction."""

import logging
import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.ml.classifiers import TrainingSet
from cupel.ml.evaluation import ConfusionMatrix
from cupel.ml.features import FeatureEncoder
from cupel.ml.splits import holdout_split

log = logging.getLogger(__name__)

# Days since last purchase defines the label, so it is excluded to avoid target leakage.
NUMERIC_FEATURES = ("edad", "total_compras", "gasto_total", "ticket_promedio")
CATEGORICAL_FEATURES = ("ciudad", "segmento")
TEST_FRACTION = Fraction(1, 5)


def predict_churn(churn_table: DataFrame) -> DataFrame:
    """Score every customer with an encoder and random forest fitted on the training split only."""
    labeled = churn_table.select(
        "cliente_id",
        *NUMERIC_FEATURES,
        *CATEGORICAL_FEATURES,
        F.col("churn").alias("label")
    )
    dataset = holdout_split(labeled, "cliente_id", TEST_FRACTION, rounding=math.ceil)
    is_train = F.col("split") == "train"

    encoder = FeatureEncoder.learn(
        dataset.filter(is_train), NUMERIC_FEATURES, CATEGORICAL_FEATURES
    )
    encoded = encoder.apply(dataset)
    train = TrainingSet.of(encoded.filter(is_train), ["cliente_id"], encoder.features)
    scored = train.fit("random_forest").score(encoded)
    log.info(
        "test accuracy %.4f", ConfusionMatrix.of(scored.filter(~is_train)).accuracy
    )
    return scored.select("cliente_id", "label", "split", "probability", "prediction")
