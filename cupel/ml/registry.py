"""Table-backed registry of training runs and saved models, used instead of a tracking server."""

import json
from collections.abc import Sequence
from functools import partial
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.ml.classifiers import BASELINE, MODEL_TYPES, Classifier, TrainingSet
from cupel.ml.evaluation import ConfusionMatrix
from cupel.session import run_concurrently
from cupel.sources.literals import create_literal_df
from cupel.warehouse import Table, Warehouse, with_lineage

RUNS = Table("gold.model_runs", ("comparison_id", "model"))
RUN_SCHEMA = """
    experiment string, comparison_id string, location string, parameters string,
    model string, n_train bigint, n_test bigint, tp bigint, fp bigint, fn bigint, tn bigint,
    accuracy double, f1_macro double, accuracy_baseline double, vs_baseline double,
    is_champion boolean
"""


def compare_models(
    warehouse: Warehouse,
    experiment: str,
    train: TrainingSet,
    test: DataFrame,
    model_types: Sequence[str] = tuple(MODEL_TYPES),
) -> DataFrame:
    """Fit, evaluate and save each model type and the baseline, and append their runs to `RUNS`.

    The champion is the trained model with the highest macro F1, with ties broken by name. Returns
    the new runs.
    """
    comparison_id = uuid4().hex

    def run_trial(model_type: str) -> tuple[str, str, ConfusionMatrix]:
        classifier = train.fit(model_type)
        location = f"models/{experiment}/{comparison_id}/{model_type}"
        classifier.model.save(f"{warehouse.root}/{location}")
        parameters = json.dumps(
            {"features": list(train.features), **classifier.settings}
        )
        return location, parameters, ConfusionMatrix.of(classifier.score(test))

    model_names = [BASELINE, *model_types]
    trials = run_concurrently(
        warehouse.spark, *[partial(run_trial, name) for name in model_names]
    )
    results = {name: confusion for name, (_, _, confusion) in zip(model_names, trials)}
    champion = min(model_types, key=lambda name: (-results[name].f1_macro, name))
    baseline_accuracy = results[BASELINE].accuracy
    rows = [
        (
            experiment,
            comparison_id,
            location,
            parameters,
            name,
            train.size,
            sum(result),
            *result,
        )
        + (
            result.accuracy,
            result.f1_macro,
            baseline_accuracy,
            result.accuracy - baseline_accuracy,
            name == champion,
        )
        for name, (location, parameters, result) in zip(model_names, trials)
    ]
    runs = create_literal_df(warehouse.spark, rows, RUN_SCHEMA)
    warehouse.append(RUNS, with_lineage(runs.coalesce(1)))
    return runs


def load_champion(warehouse: Warehouse, experiment: str) -> Classifier:
    """Load the champion model from the experiment's latest comparison."""
    champions = warehouse.read(RUNS).filter(
        F.col("is_champion") & (F.col("experiment") == experiment)
    )
    run = champions.orderBy(F.desc("_processed_at")).first()
    if run is None:
        raise LookupError(f"the experiment {experiment} has no runs")
    model = PipelineModel.load(f"{warehouse.root}/{run.location}")
    return Classifier(run.model, model, json.loads(run.parameters))
