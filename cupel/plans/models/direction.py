"""Price direction classifiers for the 24-hour change and the next-day close."""

import logging
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import holds
from cupel.functions.dates import date_literal
from cupel.ml.classifiers import TrainingSet
from cupel.ml.evaluation import ConfusionMatrix
from cupel.ml.registry import compare_models, load_champion
from cupel.ml.splits import Fold, expanding_window_folds, holdout_split
from cupel.scratch import checkpoint
from cupel.session import run_concurrently
from cupel.sources.literals import create_literal_df
from cupel.warehouse import Warehouse

log = logging.getLogger(__name__)

EXPERIMENT = "price_direction"
# Price change columns are excluded to avoid target leakage.
FEATURES = (
    "market_cap",
    "total_volume",
    "market_cap_rank",
    "supply_ratio",
    "ath_distance_pct",
    "market_dominance",
)
TEST_FRACTION = Fraction(3, 10)

PANEL_FEATURES = ("ret_1d", "ret_3d", "vol_chg", "mcap_rank")
MIN_PANEL_ROWS = 10
FOLD_SCHEMA = """
    fold int, train_end date, test_start date, test_end date, n_train bigint, n_test bigint,
    baseline_accuracy double, correct bigint, accuracy double
"""


def build_labeled_dataset(coins: DataFrame) -> DataFrame:
    """Return a stratified split of coins with no missing features, labeled 1 if the price rose."""
    price_increased = holds(F.col("price_change_percentage_24h") > 0).cast("int")
    labeled = coins.select("id", *FEATURES, price_increased.alias("label")).dropna()
    return holdout_split(labeled, "id", TEST_FRACTION, stratified=True)


def _parts(dataset: DataFrame) -> tuple[TrainingSet, DataFrame]:
    train = TrainingSet.of(dataset.filter("split = 'train'"), ["id"], FEATURES)
    return train, dataset.filter("split = 'test'")


def predict_with_random_forest(dataset: DataFrame) -> DataFrame:
    """Fit a random forest on the training split, log test metrics and score every coin."""
    train, test = _parts(dataset)
    model = train.fit("random_forest")
    metrics = ConfusionMatrix.of(model.score(test))
    log.info(
        "test accuracy %.4f against a baseline of %.4f; %s; %s",
        metrics.accuracy,
        metrics.accuracy_of_always(train.majority),
        metrics,
        metrics.per_class,
    )
    return model.score(dataset).select(
        "id", "label", "split", "probability", "prediction"
    )


def compute_feature_importance(dataset: DataFrame) -> DataFrame:
    """Rank features by normalized impurity-based importance; all values are 0 if no tree splits."""
    model = _parts(dataset)[0].fit("random_forest")
    importances = zip(
        FEATURES, model.importances() or [0.0] * len(FEATURES), strict=True
    )
    ranked = sorted(importances, key=lambda pair: (-pair[1], pair[0]))
    rows = [(*pair, position) for position, pair in enumerate(ranked, start=1)]
    return create_literal_df(
        dataset.sparkSession, rows, "feature string, importance double, position int"
    )


def model_comparison(warehouse: Warehouse, dataset: DataFrame) -> DataFrame:
    """Record a run for each model type and verify that the saved champion loads and scores."""
    train, test = _parts(dataset)
    runs = compare_models(warehouse, EXPERIMENT, train, test)
    champion = load_champion(warehouse, EXPERIMENT)
    log.info(
        "reloaded champion %s: %s",
        champion.kind,
        ConfusionMatrix.of(champion.score(test)),
    )
    return runs


def run_walk_forward_validation(panel: DataFrame) -> DataFrame:
    """Evaluate a next-day random forest on expanding-window folds, training only on past data."""
    spark = panel.sparkSession
    dataset = checkpoint(
        panel.dropna(subset=list(PANEL_FEATURES)).withColumnRenamed(
            "target_next", "label"
        )
    )
    rows_per_day = dict(dataset.groupBy("fecha").count().collect())
    has_enough_rows = sum(rows_per_day.values()) >= MIN_PANEL_ROWS
    folds = expanding_window_folds(sorted(rows_per_day)) if has_enough_rows else []

    def evaluate_fold(fold: Fold) -> tuple:
        date_col = F.col("fecha")
        train_df = dataset.filter(date_col <= date_literal(fold.train_end))
        test_df = dataset.filter(
            date_col.between(date_literal(fold.test_start), date_literal(fold.test_end))
        )
        train = TrainingSet.of(train_df, ["crypto_id", "fecha"], PANEL_FEATURES)
        metrics = ConfusionMatrix.of(train.fit("random_forest").score(test_df))
        baseline = metrics.accuracy_of_always(train.majority)
        return (
            *fold,
            train.size,
            sum(metrics),
            baseline,
            metrics.correct,
            metrics.accuracy,
        )

    results = run_concurrently(spark, *[partial(evaluate_fold, fold) for fold in folds])
    return create_literal_df(spark, results, FOLD_SCHEMA)
