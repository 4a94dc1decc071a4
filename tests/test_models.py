import math
from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from cupel.ml.classifiers import MODEL_TYPES, TrainingSet
from cupel.ml.evaluation import ConfusionMatrix
from cupel.ml.features import FeatureEncoder
from cupel.ml.registry import RUNS, load_champion
from cupel.ml.splits import expanding_window_folds, holdout_split
from cupel.plans.customers.queries import churn_abt
from cupel.plans.market.queries import market_abt, market_panel_features
from cupel.plans.models import churn, direction, queries
from tests.helpers import assert_rows

# How far a model's holdout accuracy may fall below that of the best single-feature threshold rule.
TOLERANCE = 0.05


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def coins(spark, large_dir):
    return direction.build_labeled_dataset(market_abt(spark, large_dir))


def best_threshold_accuracy(pdf, features) -> float:
    """Fit the best `feature > t` rule (or its inverse) on train and return its test accuracy."""
    train_pdf = pdf[pdf.split == "train"]
    test_pdf = pdf[pdf.split == "test"]
    rules = []
    for feature in features:
        values = train_pdf[feature].to_numpy(float)
        labels = train_pdf.label.to_numpy()
        for threshold in np.unique(values):
            accuracy = np.mean((values > threshold) == labels)
            rules += [
                (accuracy, feature, threshold, 1),
                (1 - accuracy, feature, threshold, 0),
            ]
    _, feature, threshold, label_above = max(rules)
    return np.mean(
        (test_pdf[feature].to_numpy(float) > threshold)
        == (test_pdf.label == label_above)
    )


def assert_valid_predictions(pdf, features) -> None:
    assert pdf.probability.between(0, 1).all()
    assert ((pdf.probability > 0.5) == pdf.prediction).all()
    accuracy = (pdf.prediction == pdf.label).groupby(pdf.split).mean()
    assert (
        accuracy["train"]
        >= pdf[pdf.split == "train"].label.value_counts(normalize=True).max()
    )
    assert accuracy["test"] >= best_threshold_accuracy(pdf, features) - TOLERANCE


def test_holdout_split_is_exact_and_independent_of_partitioning(spark):
    df = spark.range(20).withColumn("label", (F.col("id") < 5).cast("int"))
    split_df = holdout_split(df, "id", Fraction(3, 10), stratified=True)
    assert_rows(
        split_df.where("split = 'test'").groupBy("label").count(), [(0, 5), (1, 2)]
    )
    assert_rows(
        holdout_split(df.repartition(7), "id", Fraction(3, 10), stratified=True),
        split_df,
    )
    rounded_up_df = holdout_split(df.limit(6), "id", Fraction(1, 5), rounding=math.ceil)
    assert rounded_up_df.where("split = 'test'").count() == 2


def test_expanding_window_test_periods_do_not_overlap():
    days = [date(2025, 1, 1) + timedelta(n) for n in range(9)]
    folds = [
        (fold.train_end.day, fold.test_start.day, fold.test_end.day)
        for fold in expanding_window_folds(days)
    ]
    assert folds == [(3, 4, 5), (5, 6, 7), (7, 8, 9)]
    assert (
        len(expanding_window_folds(days[:3])) == 2
        and expanding_window_folds(days[:2]) == []
    )


def test_confusion_matrix_metrics():
    matrix = ConfusionMatrix(tp=3, fp=1, fn=2, tn=4)
    assert (matrix.accuracy, matrix.accuracy_of_always(1)) == (0.7, 0.5)
    assert matrix.per_class[1] == pytest.approx((3 / 4, 3 / 5, 2 / 3))
    assert matrix.f1_macro == pytest.approx((2 / 3 + 8 / 11) / 2)
    assert ConfusionMatrix(0, 0, 0, 5).f1_macro == 0.5


def test_encoder_keeps_rows_with_unseen_or_missing_values(spark):
    schema = "age int, town string, empty string"
    train_df = spark.createDataFrame(
        [(10, "b", None), (20, "a", None), (None, "b", None)], schema
    )
    encoder = FeatureEncoder.learn(train_df, ["age"], ["town", "empty"])
    test_df = spark.createDataFrame(
        [(None, "new", "x"), (1, None, None), (2, "a", None)], schema
    )
    encoded = [
        (row.age, list(row.town_one_hot)) for row in encoder.apply(test_df).collect()
    ]
    assert encoded == [(15, [0, 0, 1]), (1, [0, 0, 1]), (2, [0, 1, 0])]


def test_each_category_gets_distinct_one_hot_index(spark):
    train_df = spark.range(1000).withColumn("town", F.col("id").cast("string"))
    encoded = FeatureEncoder.learn(train_df, ["id"], ["town"]).apply(train_df).collect()
    assert len({tuple(row.town_one_hot.indices) for row in encoded}) == 1000


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_predicts_that_class(spark, label):
    df = spark.range(5).withColumn("label", F.lit(label))
    forest = TrainingSet.of(df, ["id"], ["id"]).fit("random_forest")
    assert_rows(
        forest.score(df).select("probability", "prediction").distinct(),
        [(float(label), label)],
    )


def test_direction_forest_meets_holdout_baseline(spark, large_dir, coins):
    scored_df = queries.direction_forest_predictions(spark, large_dir)
    scored_pdf = scored_df.join(coins, ["id", "label", "split"]).toPandas()
    assert len(scored_pdf) == coins.count()
    assert_valid_predictions(scored_pdf, direction.FEATURES)


def test_feature_importances_are_independent_of_partitioning(coins):
    constant_volume_df = coins.withColumn("total_volume", F.lit(1.0))
    importances = direction.compute_feature_importance(constant_volume_df).collect()
    assert (
        importances
        == direction.compute_feature_importance(
            constant_volume_df.repartition(5)
        ).collect()
    )
    assert sum(row.importance for row in importances) == pytest.approx(1)
    assert tuple(importances[-1]) == ("total_volume", 0, 6)


def test_all_runs_are_logged_and_champion_can_be_served(warehouse, coins):
    runs = {
        run.model: run for run in direction.model_comparison(warehouse, coins).collect()
    }
    min_accuracy = (
        best_threshold_accuracy(coins.toPandas(), direction.FEATURES) - TOLERANCE
    )
    assert all(runs[model_type].accuracy >= min_accuracy for model_type in MODEL_TYPES)
    assert runs["baseline"].vs_baseline == 0 and warehouse.read(RUNS).count() == 5

    (champion,) = [run for run in runs.values() if run.is_champion]
    assert champion.f1_macro == max(
        runs[model_type].f1_macro for model_type in MODEL_TYPES
    )
    scored_df = load_champion(warehouse, direction.EXPERIMENT).score(
        coins.where("split = 'test'")
    )
    assert ConfusionMatrix.of(scored_df) == (
        champion.tp,
        champion.fp,
        champion.fn,
        champion.tn,
    )


def test_time_series_validation_trains_only_on_past_data(spark, source_dir):
    panel_pdf = market_panel_features(spark, source_dir).dropna().toPandas()
    folds = queries.direction_time_series_validation(spark, source_dir).collect()
    assert [fold.fold for fold in folds] == [1, 2, 3] and folds[
        -1
    ].test_end == panel_pdf.fecha.max()
    for fold in folds:
        train_pdf = panel_pdf[panel_pdf.fecha < fold.test_start]
        test_pdf = panel_pdf[panel_pdf.fecha.between(fold.test_start, fold.test_end)]
        assert (fold.train_end, fold.n_train, fold.n_test) == (
            train_pdf.fecha.max(),
            len(train_pdf),
            len(test_pdf),
        )
        majority_class = train_pdf.target_next.mean() > 0.5
        assert fold.baseline_accuracy == pytest.approx(
            (test_pdf.target_next == majority_class).mean()
        )
        assert fold.accuracy == fold.correct / fold.n_test


def test_churn_forest_meets_holdout_baseline(spark, large_dir):
    customers_df = churn_abt(spark, large_dir)
    scored_pdf = (
        queries.churn_classifier(spark, large_dir)
        .join(customers_df, "cliente_id")
        .toPandas()
    )
    assert (
        len(scored_pdf) == customers_df.count()
        and (scored_pdf.label == scored_pdf.churn).all()
    )
    assert (scored_pdf.split == "test").sum() == math.ceil(len(scored_pdf) / 5)
    assert_valid_predictions(scored_pdf, churn.NUMERIC_FEATURES)
