"""From raw documents to training batches: filter, deduplicate, mix and pack.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <source> <output>

The source directory contains the Parquet tables `documents` and `labels`. Each stage consumes the
full output of the previous one and is materialized to Parquet, so losing an executor recomputes at
most part of one stage. Every stage except the last preserves the input columns, regardless of
their names.

All stages treat null text as empty, never truncate long text, and return empty output for empty
input. A null source forms its own group, and null ids sort last when breaking ties. Duplicate rows
get the same filter result, are reduced to one by either deduplication stage, are sampled together
during mixing, and are packed individually.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from cupel import build_session
from cupel.llm import corpus, exact_dedup, mixing, packing, quality, simhash, tokens
from cupel.scratch import stage
from cupel.sources.raw import read_text_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and use it to filter the corpus.

    If no documents are labelled, all are kept.
    """
    model = quality.fit_quality_model(docs, corpus.load_training_labels(spark, sf_dir))
    return quality.filter_by_quality(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and keeping the lowest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster transitively by SimHash Hamming distance <= 4 and keep each cluster's lowest id."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights at the same total size, capped at three epochs.

    A document sampled more than once appears as duplicate rows.
    """
    weights = mixing.assign_cyclic_weights(docs, corpus.WEIGHT_CYCLE)
    return mixing.mix(docs, mixing.plan_mix(docs, weights, max_epochs=3))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including duplicates, and return each sequence's batch position."""
    return packing.pack(tokens.with_token_count(docs, tokens.Tokenizer.from_file()))


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the source documents and return the batch layout."""
    docs = read_text_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="the folder of raw tables")
    parser.add_argument(
        "output", help="a new folder for the batches of padded token ids"
    )
    args = parser.parse_args(argv)

    spark = build_session()
    layout_df = run(spark, args.source)
    selected_docs = read_text_table(spark, args.source, "documents").join(
        layout_df, "doc_id", "left_semi"
    )
    batches_df = packing.collate(
        layout_df, tokens.with_token_ids(selected_docs, tokens.Tokenizer.from_file())
    )
    batches_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
