import random
from zlib import crc32

import numpy as np
import pytest

from cupel.llm import quality, queries
from cupel.llm.quality import fit_quality_model, filter_by_quality, score_quality
from cupel.llm.quality.additive import AdditiveModel
from cupel.llm.quality.boosting import BoostingSettings, fit_additive_model
from cupel.llm.quality.features import measure
from cupel.sources.literals import create_literal_df
from tests.helpers import assert_rows
from tests.llm.rows import (
    assert_columns_preserved,
    documents,
    get_physical_plan,
    generate_text,
    read_source_rows,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def held_out_accuracy(label_fn, settings):
    rng = np.random.default_rng(1)
    features = rng.uniform(-1, 1, (6000, 4))
    labels = label_fn(*features.T) ^ (rng.random(6000) < 0.05)
    model = fit_additive_model(
        "abcd", features[:4000], labels[:4000].astype(float), settings
    )
    return (
        model,
        (
            (model.probability(features[4000:]) >= 0.5) == label_fn(*features[4000:].T)
        ).mean(),
    )


def test_main_effects_learn_nonlinear_boundary():
    _, accuracy = held_out_accuracy(
        lambda a, b, c, d: np.abs(b) < 0.4, BoostingSettings(pairs=0)
    )
    assert accuracy > 0.97


def test_learning_interaction_requires_pairwise_term():
    def compute_xor_labels(a, b, c, d):
        return (a > 0.1) ^ (c > -0.2)

    model, accuracy = held_out_accuracy(compute_xor_labels, BoostingSettings(pairs=1))
    assert model.terms[-1].features == (0, 2) and accuracy > 0.92
    assert held_out_accuracy(compute_xor_labels, BoostingSettings(pairs=0))[1] < 0.7


def test_score_matches_summed_terms_after_json_round_trip():
    model, _ = held_out_accuracy(
        lambda a, b, c, d: a * b > c, BoostingSettings(cycles=10)
    )
    features = np.random.default_rng(2).normal(size=(20, 4))
    log_odds = model.intercept + sum(model.contributions(features).values())
    restored = AdditiveModel.from_json(model.to_json())
    assert restored.probability(features) == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_extracts_features_from_short_text():
    features = measure("Go go go!\n\n# 12\n# 12")
    assert (features.words, features.distinct_word_share) == (7, 5 / 7)
    assert (features.repeated_word_pair_share, features.doubled_word_share) == (
        1 / 7,
        0,
    )
    assert (features.upper_case_share, features.symbol_share) == (1 / 20, 2 / 20)
    assert (features.finished_line_share, features.repeated_line_share) == (
        1 / 3,
        1 / 3,
    )
    assert not any(measure(""))


@pytest.fixture(scope="module")
def corpus():
    """Generate synthetic documents, corrupting every third one as a negative example (label 0)."""
    rng = random.Random(3)
    texts = [generate_text(rng, 80) + "." for _ in range(150)]
    return [
        (i, text if i % 3 else text.replace(" ", "$$$ "))
        for i, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(doc_id, min(doc_id % 3, 1)) for doc_id in range(100)]
    edge_cases = [rows[0], (1, 0), (None, 1), (100, None), (101, 7), (9999, 1)]
    return create_literal_df(spark, rows + edge_cases, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(spark, corpus, labels):
    docs_df = with_conflicting_columns(
        documents(spark, [*corpus, corpus[2], (None, None)])
    )
    return fit_quality_model(docs_df, with_conflicting_columns(labels))


def test_filters_unlabelled_documents_by_quality_without_shuffle(spark, corpus, model):
    filtered_df = filter_by_quality(documents(spark, corpus[100:]), model)
    assert_rows(filtered_df, [row for row in corpus[100:] if row[0] % 3])
    assert (
        "Exchange" not in get_physical_plan(filtered_df)
        and get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )


def test_training_sample_is_bounded_and_deterministic(
    spark, corpus, labels, monkeypatch
):
    monkeypatch.setattr(
        quality, "fit_additive_model", lambda _, features, *__: features.tolist()
    )
    docs_df = documents(spark, corpus * 2)
    sample = fit_quality_model(docs_df, labels, max_examples=30)
    assert len(sample) == 30
    assert fit_quality_model(docs_df.repartition(5), labels, max_examples=30) == sample


def test_edge_case_rows_and_conflicting_columns(spark, corpus, model):
    mostly_corrupted_text = corpus[1][1] + corpus[0][1] * 3000
    rows = [(1, None), (2, ""), (None, "😀"), (None, "😀"), (3, mostly_corrupted_text)]
    scored_df = score_quality(with_conflicting_columns(documents(spark, rows)), model)
    assert_columns_preserved(scored_df)
    null_score, empty_score, emoji_score, duplicate_score, corrupted_score = [
        row.quality_score for row in scored_df.collect()
    ]
    assert (
        0 <= null_score == empty_score <= 1
        and 0 <= emoji_score == duplicate_score <= 1
        and corrupted_score < 0.5
    )


def test_empty_inputs(spark, corpus, labels, model):
    assert score_quality(documents(spark, []), model).collect() == []
    untrained_model = fit_quality_model(documents(spark, []), labels)
    assert (
        score_quality(documents(spark, corpus[:1]), untrained_model)
        .first()
        .quality_score
        == 0.5
    )


def test_query_is_accurate_on_held_out_labels(spark, source_dir):
    labels = dict(read_source_rows(source_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, source_dir).collect()
    assert len(rows) == len(read_source_rows(source_dir, "documents", "doc_id"))
    for row in rows:
        assert row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1)
        assert row.predicted == (row.score >= 0.5)
    eval_rows = [
        row for row in rows if row.held_out and labels.get(row.doc_id) is not None
    ]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) >= 0.97
