"""Source weights and holdout splits shared by the queries and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.columns import holds
from cupel.sources.raw import read_raw

# Weights assigned round-robin to the sources, sorted by name.
WEIGHT_CYCLE = (5, 2, 1)


def in_fold(fold: int, num_folds: int, id_column: str = "doc_id") -> Column:
    """Check whether the CRC-32 of a row's id assigns it to `fold`; false for a null id."""
    return holds(F.crc32(F.col(id_column).cast("string")) % num_folds == fold)


def is_classifier_holdout() -> Column:
    return in_fold(1, 3)


def is_language_model_holdout() -> Column:
    return in_fold(0, 10)


def load_training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the classifier's training labels, excluding those held out for evaluation."""
    return read_raw(spark, source_dir, "labels").filter(~is_classifier_holdout())
