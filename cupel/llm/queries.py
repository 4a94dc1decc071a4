"""Queries that run each corpus operator with production settings on a full source table.

The tables are `documents` (doc_id, text, source), `pages` (page_id, url, html), `labels` (doc_id,
quality) and `embeddings` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm import corpus, mixing, neighbours, quality
from cupel.llm.columns import word_count
from cupel.llm.exact_dedup import mark_exact_duplicates
from cupel.llm.html import extract_text
from cupel.llm.language_model import score_texts, train_model
from cupel.llm.line_dedup import drop_boilerplate_lines, extract_host
from cupel.llm.packing import pack
from cupel.llm.pii import KINDS, find_personal_data
from cupel.llm.simhash import group_near_duplicates
from cupel.llm.tokens import Tokenizer, with_token_count
from cupel.scratch import stage
from cupel.sources.raw import read_text_table

# Sampling interval for query vectors, and the number of nearest neighbours per query.
QUERY_EVERY, NEIGHBOURS = 20, 20


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the visible text of each web page, preserving its layout."""
    pages = extract_text(read_text_table(spark, source_dir, "pages"))
    return pages.select("page_id", "url", "title", "text")


def pages_without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract each page's text and drop lines repeated across many pages of the same host."""
    pages = page_texts(spark, source_dir).select(
        "page_id", extract_host("url").alias("host"), "text"
    )
    return drop_boilerplate_lines(stage(pages)).drop("text")


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")


def _count_spans_of_kind(spans: Column, kind: str) -> Column:
    return (
        F.size(F.filter(spans, lambda span: span.kind == kind))
        .cast("long")
        .alias(f"n_{kind}")
    )


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each document's PII spans. Per-kind counts and the digest exclude obfuscated spans."""
    all_spans = F.col("personal_data")
    plain_spans = F.filter(all_spans, lambda span: ~span.disguised)
    return find_personal_data(read_text_table(spark, source_dir, "documents")).select(
        "doc_id",
        *(_count_spans_of_kind(plain_spans, kind) for kind in KINDS),
        F.sha2(_format_spans(plain_spans), 256).alias("base_sha256"),
        _format_spans(all_spans).alias("spans"),
        (F.size(all_spans) - F.size(plain_spans)).cast("long").alias("n_disguised"),
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    documents = read_text_table(spark, source_dir, "documents")
    model = quality.fit_quality_model(
        documents, corpus.load_training_labels(spark, source_dir)
    )
    score = F.col("quality_score")
    return quality.score_quality(documents, model).select(
        "doc_id",
        corpus.is_classifier_holdout().alias("held_out"),
        score.alias("score"),
        (score >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on a 90% split, and a unigram baseline."""
    documents = read_text_table(spark, source_dir, "documents")
    is_holdout = corpus.is_language_model_holdout()
    model = train_model(documents.filter(~is_holdout))
    return score_texts(documents, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_log10_probability").alias("base_score"),
        F.col("log10_probability").alias("score"),
        "perplexity",
    )


def nearest_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Index all embeddings and find every 20th vector's top 20 neighbours by inner product."""
    vectors = read_text_table(spark, source_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return neighbours.search(neighbours.build_index(vectors), queries, NEIGHBOURS)


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate component."""
    grouped = group_near_duplicates(read_text_table(spark, source_dir, "documents"))
    return grouped.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's duplicate group size and which copy to keep, ignoring whitespace."""
    marked = mark_exact_duplicates(read_text_table(spark, source_dir, "documents"))
    return marked.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return how many words each document contributes to a source mix capped at three epochs."""
    documents = read_text_table(spark, source_dir, "documents")
    sizes = stage(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan = mixing.plan_mix(
        sizes, mixing.assign_cyclic_weights(sizes, corpus.WEIGHT_CYCLE), size="size"
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixing.with_copy_counts(sizes, plan).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def training_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokenise each document and assign its sequences to length-bucketed batches."""
    documents = read_text_table(spark, source_dir, "documents")
    return pack(with_token_count(documents, Tokenizer.from_file()))
