"""Test every query against edge-case and empty source tables. All data is synthetic."""

from functools import partial

import pytest

from cupel.llm.__main__ import QUERIES
from cupel.session import run_concurrently
from cupel.sources.literals import create_literal_df
from tests.helpers import assert_rows

LONG_TEXT = "word " * 200_000 + "jo@example.org"
TABLES = {
    "documents": (
        "doc_id long, text string, source string",
        [
            (1, None, None),
            (2, "", "a"),
            *[(3, "x  y", "a")] * 2,
            (None, "x y", "a"),
            (5, LONG_TEXT, ""),
        ],
    ),
    "labels": ("doc_id long, quality int", [(3, 1), (3, 1), (5, None), (None, 0)]),
    "pages": (
        "page_id long, url string, html string",
        [
            (1, None, None),
            (None, "", ""),
            *[(2, "//a", "<p>x")] * 3,
            (3, "//a", LONG_TEXT),
        ],
    ),
    "embeddings": (
        "vec_id long, embedding array<float>",
        [*[(0, [1.0])] * 2, (1, [2.0]), (2, [2.0]), (20, None), (None, [3.0])],
    ),
}
# Extra input columns whose names collide with query output columns.
CONFLICTING_COLUMNS = "score held_out size target taken n_tokens spans kept title host rank vector".split()


def run_queries(spark, source_dir, rows_per_table=None):
    for name, (schema, rows) in TABLES.items():
        df = create_literal_df(spark, rows[:rows_per_table], schema)
        conflicting_df = df.selectExpr(
            "*", *(f"array('x') AS {column}" for column in CONFLICTING_COLUMNS)
        )
        conflicting_df.write.parquet(f"{source_dir}/{name}.parquet")
    queries = [partial(query, spark, str(source_dir)) for query in QUERIES.values()]
    return dict(zip(QUERIES, run_concurrently(spark, *queries)))


def test_empty_inputs_produce_empty_results(spark, tmp_path):
    assert not any(df.collect() for df in run_queries(spark, tmp_path, 0).values())


@pytest.fixture(scope="module")
def odd_results(spark, tmp_path_factory):
    return run_queries(spark, tmp_path_factory.mktemp("odd"))


@pytest.mark.parametrize(
    ("query", "expression", "expected"),
    [
        ("page_texts", "length(text)", [0, 0, 1, 1, 1, len(LONG_TEXT)]),
        (
            "pages_without_boilerplate",
            "length(clean_text)",
            [0, 0, 0, 0, 0, len(LONG_TEXT)],
        ),
        ("personal_data", "spans", ["", "", "", "", "", "email:1000000:1000014"]),
        ("quality_scores", "score BETWEEN 0 AND 1", [True] * 6),
        ("language_model_scores", "n_tokens", [1, 1, 3, 3, 3, 200_002]),
        (
            "nearest_neighbours",
            "concat_ws(' ', query_id, rank, vec_id)",
            ["0 1 1", "0 2 2"],
        ),
        ("near_duplicates", "component_id", [1, 1, 3, 3, 3, 5]),
        ("exact_duplicates", "keep_id", [1, 1, 3, 3, 3, 5]),
        ("source_mix", "target", [0.0, 18.0, 18.0, 18.0, 18.0, 199_989.0]),
        ("training_batches", "sum(int(start = 0))", [6]),
    ],
)
def test_edge_case_rows_produce_expected_results(
    odd_results, query, expression, expected
):
    assert_rows(
        odd_results[query].selectExpr(expression), [(value,) for value in expected]
    )
