"""Train an n-gram language model on a corpus.

The first pass builds the vocabulary. The second counts the highest-order n-grams, and each lower
order is then derived from the distinct n-grams of the order above. Every shuffle is partitioned by
the hash of the full n-gram after map-side aggregation, so frequent words and contexts cause no skew.
"""

import math
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.language_model import blocks
from cupel.llm.language_model.model import NgramField, NgramModel, estimate_discounts
from cupel.llm.language_model.routing import ShuffleRoute
from cupel.llm.language_model.tables import ShardedTable
from cupel.llm.language_model.words import FIRST_WORD_ID, START_ID, tokenize_batch
from cupel.llm.workers import ship_package, sanitize_text
from cupel.paths import StoragePath
from cupel.scratch import create_scratch_dir

# Estimates used to size tasks before counts are available; neither affects model probabilities.
BYTES_PER_TOKEN = 5
TOKENS_PER_NEW_WORD = 8

# Each shard emits one metadata note with summary statistics for every order processed so far: the
# total count, and the number of n-grams with a count of 1, 2, 3 and 4.
_SUMMARY_SIZE = 5


def _count_words(
    texts: DataFrame, table: ShardedTable, route: ShuffleRoute
) -> tuple[int, int]:
    """Write the vocabulary and return the total and distinct token counts.

    Ids are assigned by descending frequency within each shard, so frequent words need fewer bits.
    """

    def emit_word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = np.empty((2, 0), np.uint64)
        for batch in batches:
            for tokenized in tokenize_batch(
                batch["text"], route.task_records * BYTES_PER_TOKEN
            ):
                counts = np.bincount(tokenized.codes).astype(np.uint64)
                buffer = np.hstack([buffer, [tokenized.hashes, counts]])
                if buffer.shape[1] >= route.task_records:
                    yield route.send(buffer)
                    buffer = buffer[:, :0]
        yield route.send(buffer)

    def write_shard(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = key[0].as_py()
        hashes, (_, counts), _ = route.receive(batches)
        ids = np.empty_like(counts)
        frequency_order = np.argsort(counts, kind="stable")[::-1]
        ids[frequency_order] = (
            FIRST_WORD_ID + shard + table.shards * np.arange(len(ids))
        )
        table.write(shard, hashes, np.stack([ids, counts]))
        yield pa.record_batch({"tokens": [int(counts.sum())], "words": [len(counts)]})

    by_shard = route.deliver(texts.mapInArrow(emit_word_counts, blocks.SCHEMA))
    shard_totals = by_shard.applyInArrow(write_shard, "tokens long, words long")
    return tuple(shard_totals.agg(F.sum("tokens"), F.sum("words")).first())


def _emit_ngram_counts(
    texts: DataFrame, vocabulary: ShardedTable, route: ShuffleRoute
) -> DataFrame:
    """Emit highest-order n-gram counts. The all-`START_ID` n-gram holds the number of texts."""
    order = route.key_fields

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary_reader = vocabulary.open()
        for batch in batches:
            for tokenized in tokenize_batch(
                batch["text"], route.task_records * BYTES_PER_TOKEN
            ):
                ids, _ = vocabulary_reader.find([tokenized.hashes])
                block = np.ones((order + 1, len(tokenized.codes) + 1), np.uint64)
                block[:order, 1:] = tokenized.history(ids, order)
                block[:, 0] = [*[START_ID] * order, len(tokenized.starts)]
                yield route.send(block)

    return texts.mapInArrow(count_ngrams, blocks.SCHEMA)


def _compute_lower_order_stats(
    ids: np.ndarray, counts: np.ndarray, follower_counts: np.ndarray
) -> np.ndarray:
    """Compute the contribution of distinct n-grams to the statistics of the next lower order.

    Each n-gram adds one to its suffix's count, and adds its `follower_counts` (distinct following
    words, or occurrences at the highest order) to that suffix's context total. As a result, only
    n-grams with a count above 1 must update their own context, and the many singletons are skipped.
    """
    repeated = np.flatnonzero(counts > 1)
    block = np.zeros(
        (len(ids) - 1 + len(NgramField), len(counts) + len(repeated)), np.uint64
    )
    block[: len(ids) - 1, : len(counts)] = ids[1:]
    block[: len(ids) - 1, len(counts) :] = ids[:-1, repeated]
    suffixes, contexts = np.hsplit(block[len(ids) - 1 :], [len(counts)])
    suffixes[NgramField.COUNT], suffixes[NgramField.TOTAL] = counts > 0, follower_counts
    surplus = counts[repeated] - 1
    contexts[NgramField.SURPLUS :] = surplus, surplus == 1, surplus > 1
    return block


def _write_ngram_table(
    partial_counts: DataFrame,
    order: int,
    tables: list[ShardedTable],
    routes: list[ShuffleRoute],
) -> DataFrame:
    """Aggregate and write the n-grams of one order, and emit statistics for the next lower order."""
    table = tables[order - 1]
    route = routes[order - 1]

    def write_shard(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = key[0].as_py()
        hashes, block, notes = route.receive(batches)
        ids, fields = block[:order], block[order:]
        table.write(shard, hashes, fields)

        counts = fields[NgramField.COUNT] * (ids[-1] != START_ID)
        counts_of_counts = [
            np.count_nonzero(counts == count) for count in range(1, _SUMMARY_SIZE)
        ]
        summary = (
            np.array(notes, np.int64)
            .reshape(-1, len(tables), _SUMMARY_SIZE)
            .sum(axis=0)
        )
        summary[order - 1] = [int(counts.sum()), *counts_of_counts]
        yield blocks.build_notes_batch(shard, [summary.ravel()])
        if order > 1:
            is_highest_order = order == len(tables)
            follower_counts = (
                fields[0]
                if is_highest_order
                else fields[NgramField.TOTAL] - fields[NgramField.SURPLUS]
            )
            yield routes[order - 2].send(
                _compute_lower_order_stats(ids, counts, follower_counts)
            )

    return route.deliver(partial_counts).applyInArrow(write_shard, blocks.SCHEMA)


def _choose_shard_count(
    spark: SparkSession, n_records: float, task_records: int
) -> int:
    """Choose a shard count that bounds shard size and uses all cores unless shards would be tiny."""
    min_shards = n_records / task_records
    return max(
        1,
        math.ceil(min_shards),
        min(spark.sparkContext.defaultParallelism, int(16 * min_shards)),
    )


def train_model(
    documents: DataFrame,
    folder: str | None = None,
    *,
    order: int = 3,
    text_column: str = "text",
    task_records: int = 1_000_000,
    fan_out: int = 2048,
) -> NgramModel:
    """Train an n-gram model of the given `order` on all tokens. The input is scanned three times.

    `folder` must not exist yet and must be accessible to all executors. If omitted, the model is
    kept only for the lifetime of the application. `task_records` is the approximate number of
    n-grams a task holds at once, and thus the shard size; each n-gram needs about 250 bytes of
    worker memory. A task sends to at most about `fan_out` others, so each `fan_out`-fold increase
    in the shard count adds one shuffle.

    A null or empty text contributes only an end token, and duplicate rows are all counted. With
    empty input, the model assigns every token a probability of 1. Other columns are ignored.
    """
    if order < 1 or fan_out < 2:
        raise ValueError(
            "the order of an n-gram model is at least 1, and the fan-out at least 2"
        )
    spark = documents.sparkSession
    ship_package(spark)
    if folder and StoragePath(spark, folder).exists():
        raise FileExistsError(folder)
    root = StoragePath(
        spark, folder := folder or create_scratch_dir(spark, "language-model")
    ).uri()
    texts = documents.select(sanitize_text(text_column).alias("text"))

    corpus_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = _choose_shard_count(
        spark, corpus_bytes / BYTES_PER_TOKEN / TOKENS_PER_NEW_WORD, task_records
    )
    # Executors identify a distributed directory by its basename, so the basename must be unique.
    vocabulary = ShardedTable(f"{root}/words-{uuid4().hex}", "words", n_shards, width=2)
    word_route = ShuffleRoute(1, 2, n_shards, task_records, fan_out)
    n_tokens, vocabulary_size = _count_words(texts, vocabulary, word_route)
    vocabulary.distribute(spark)

    ngrams_path, n_shards = f"{root}/ngrams-{uuid4().hex}", _choose_shard_count(
        spark, n_tokens, task_records
    )
    tables = [
        ShardedTable(
            ngrams_path,
            f"order{length}",
            n_shards,
            width=1 if length == order else len(NgramField),
        )
        for length in range(1, order + 1)
    ]
    routes = [
        ShuffleRoute(length, length + table.width, n_shards, task_records, fan_out)
        for length, table in enumerate(tables, 1)
    ]
    counts_df = _emit_ngram_counts(texts, vocabulary, routes[-1])
    for length in range(order, 0, -1):
        counts_df = _write_ngram_table(counts_df, length, tables, routes)
    sum_exprs = [
        F.sum(counts_df["note"][index]) for index in range(order * _SUMMARY_SIZE)
    ]
    summaries = np.reshape(
        counts_df.agg(*sum_exprs).first(), (order, _SUMMARY_SIZE)
    ).tolist()

    discounts = [
        estimate_discounts(counts_of_counts) for _, *counts_of_counts in summaries
    ]
    total, n_singletons, n_doubletons, *_ = summaries[0]
    empty_context = [
        0,
        total,
        total - vocabulary_size,
        n_doubletons,
        vocabulary_size - n_singletons - n_doubletons,
    ]
    stored_bytes = StoragePath(spark, folder).total_size()
    model = NgramModel(
        vocabulary,
        tables,
        discounts,
        empty_context,
        n_tokens,
        vocabulary_size,
        stored_bytes,
    )
    model.save(spark, folder)
    return model
