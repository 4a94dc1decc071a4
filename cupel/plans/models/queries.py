"""Model jobs that read from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from cupel.plans.customers.queries import churn_abt
from cupel.plans.market.gold import build_coin_abt, build_snapshot_fact
from cupel.plans.market.queries import market_panel_features
from cupel.plans.market.silver import get_valid_snapshots
from cupel.plans.models import churn, direction
from cupel.sources.raw import read_raw
from cupel.warehouse import Warehouse


def _load_labeled_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    valid_snapshots = get_valid_snapshots(read_raw(spark, source_dir, "crypto_markets"))
    return direction.build_labeled_dataset(
        build_coin_abt(build_snapshot_fact(valid_snapshots))
    )


def direction_forest_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the probability that each coin rose in the last 24 hours, using a random forest."""
    return direction.predict_with_random_forest(
        _load_labeled_dataset(spark, source_dir)
    )


def direction_feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank the features of the price direction random forest by importance."""
    return direction.compute_feature_importance(
        _load_labeled_dataset(spark, source_dir)
    )


def direction_model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare four classifiers and a baseline on the same split and flag the champion."""
    runs = direction.model_comparison(
        Warehouse.scratch(spark), _load_labeled_dataset(spark, source_dir)
    )
    return runs.drop("experiment", "comparison_id", "location", "parameters")


def direction_time_series_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare a next-day random forest with the majority-class baseline on walk-forward folds."""
    return direction.run_walk_forward_validation(
        market_panel_features(spark, source_dir)
    )


def churn_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each customer's churn probability, using a random forest."""
    return churn.predict_churn(churn_abt(spark, source_dir))
