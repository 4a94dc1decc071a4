import random
from collections import Counter
from itertools import pairwise

import pytest

import corpus_pipeline
from cupel.llm import queries
from cupel.llm.__main__ import main
from cupel.llm.tokens import Tokenizer
from cupel.scratch import stage
from cupel.sources.literals import create_literal_df
from cupel.sources.raw import read_raw
from tests.helpers import assert_rows
from tests.llm.rows import generate_text, read_source_rows, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def run_stages(spark, docs_df, source_dir):
    results = {"input": docs_df}
    for name, transform in corpus_pipeline.STAGES:
        results[name] = docs_df = stage(transform(spark, docs_df, source_dir))
    return results


def tokens_by_document(rows):
    totals = Counter()
    for doc_id, n_tokens in rows:
        totals[doc_id] += n_tokens
    return totals


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    # Synthetic text; documents with IDs of 100 and up are deliberately corrupted or duplicated.
    rows = [
        (i, generate_text(rng, 1500), "rare" if i < 4 else "common") for i in range(40)
    ]
    rows += [
        (100 + i, text.replace(" ", " ### "), source) for i, text, source in rows[:20]
    ]
    rows += [
        (200, rows[5][1].replace(" ", "\t", 1), None),
        (201, rows[6][1] + " w1", None),
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id, _, _ in rows[:55]]
    create_literal_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df = create_literal_df(spark, labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    results = run_stages(spark, read_raw(spark, tmp_path, "documents"), str(tmp_path))
    id_counts = {
        name: Counter(row.doc_id for row in df.collect())
        for name, df in results.items()
    }
    dropped_ids = [
        set(before - after) for before, after in pairwise(id_counts.values())
    ]
    assert dropped_ids[:3] == [set(range(100, 120)), {200}, {201}]
    # "common" has weight 5 and "rare" 2, so the 4 rare documents are upsampled to 2/7 of 40 rows.
    assert (
        sum(id_counts["mixing"][i] for i in range(4)),
        id_counts["mixing"].total(),
    ) == (11, 40)

    count_tokens = Tokenizer.from_file().count
    mixed_lengths = [
        (row.doc_id, count_tokens(row.text)) for row in results["mixing"].collect()
    ]
    packed_lengths = results["packing"].select("doc_id", "length").collect()
    assert tokens_by_document(packed_lengths) == tokens_by_document(mixed_lengths)

    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/batches"])
    batches_df = spark.read.parquet(f"{tmp_path}/batches")
    slots_df = batches_df.selectExpr(
        "batch_id", "posexplode(lengths) AS (slot, length)"
    )
    assert_rows(slots_df, results["packing"])


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            (-1, None, None),
            (-2, "", "a"),
            *[(-3, "twice", "a")] * 2,
            (None, "w " * 400_000, None),
        ],
    ],
    ids=["empty", "odd"],
)
def test_all_stages_handle_edge_case_rows_and_conflicting_columns(
    spark, small_dir, rows
):
    docs_df = with_conflicting_columns(create_literal_df(spark, rows, DOCUMENTS_SCHEMA))
    results = run_stages(spark, docs_df, small_dir)
    layout_df = results.pop("packing")
    assert all(df.dtypes == docs_df.dtypes for df in results.values())
    assert results["quality"].count() == len(rows)
    expected_ids = {-2, -3, None} if rows else set()
    assert_rows(
        results["near_dedup"].select("doc_id"), [(doc_id,) for doc_id in expected_ids]
    )
    assert {row.doc_id for row in layout_df.collect()} == expected_ids


def test_cli_writes_batch_layout_for_all_documents(spark, small_dir, tmp_path):
    main(
        [
            queries.training_batches.__name__,
            "--source",
            small_dir,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    packed_lengths = (
        spark.read.parquet(f"{tmp_path}/out").select("doc_id", "length").collect()
    )
    count_tokens = Tokenizer.from_file().count
    texts = read_source_rows(small_dir, "documents", "doc_id", "text")
    assert tokens_by_document(packed_lengths) == {
        doc_id: count_tokens(text) for doc_id, text in texts
    }
