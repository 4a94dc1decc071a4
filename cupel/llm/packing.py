"""Length-bucketed batching of sequences, with bucket boundaries that minimise padding.

Documents are split into sequences no longer than the model's context length. Bucket boundaries are
chosen by dynamic programming over the sequence length histogram. Each sequence is padded to its
bucket's upper boundary, and a batch holds as many sequences of one bucket as fit the token budget.
`pack` computes the batch layout from lengths alone; `collate` joins the tokens onto that layout.
"""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import ColumnOrName, as_column
from cupel.llm.skew import running_sum_in_hash_order
from cupel.scratch import stage
from cupel.sources.literals import create_literal_df


def _add_bucket(
    cost: np.ndarray, lengths: np.ndarray, cum_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Update the minimum padded size of each prefix of `lengths` to allow one more bucket.

    Returns the new costs and the start index of each prefix's last bucket. That index never
    decreases as the prefix grows, which allows the divide-and-conquer optimisation.
    """
    new_cost = np.zeros_like(cost)
    starts = np.zeros(len(cost), np.intp)
    stack = [(1, len(cost) - 1, 0, len(cost) - 1)]
    while stack:
        low, high, min_start, max_start = stack.pop()
        if low <= high:
            mid = (low + high) // 2
            candidates = slice(min_start, min(max_start + 1, mid))
            totals = cost[candidates] + lengths[mid] * (
                cum_counts[mid] - cum_counts[candidates]
            )
            best = int(totals.argmin())
            new_cost[mid], starts[mid] = totals[best], min_start + best
            stack.append((low, mid - 1, min_start, min_start + best))
            stack.append((mid + 1, high, min_start + best, max_start))
    return new_cost, starts


def optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most `buckets` padded lengths, in ascending order, that minimise total padding."""
    lengths = np.array([0, *sorted(histogram)], np.int64)
    cum_counts = np.cumsum(
        [0, *(histogram[length] for length in sorted(histogram))], dtype=np.int64
    )
    cost = lengths * cum_counts
    backpointers = [np.zeros(len(lengths), np.intp)]
    for _ in range(min(buckets, len(histogram)) - 1):
        cost, starts = _add_bucket(cost, lengths, cum_counts)
        backpointers.append(starts)

    boundaries, end = [], len(histogram)
    while end:
        boundaries.append(int(lengths[end]))
        end = backpointers.pop()[end]
    return boundaries[::-1]


def _assign_length_buckets(
    histogram: Mapping[int, int], buckets: int, token_budget: int
) -> list[tuple[int, int, int, int, int]]:
    """Return lookup rows of (length, bucket, padded length, batch size, first batch id)."""
    rows, first_batch = [], 0
    for bucket, (lower, upper) in enumerate(
        pairwise([0, *optimal_boundaries(histogram, buckets)])
    ):
        lengths = [length for length in histogram if lower < length <= upper]
        batch_size = token_budget // upper
        rows += [(length, bucket, upper, batch_size, first_batch) for length in lengths]
        first_batch += -(-sum(histogram[length] for length in lengths) // batch_size)
    return rows


def _starts(token_count: Column, max_length: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), token_count - 1, F.lit(max_length))


def _split_into_sequences(token_counts: DataFrame, max_length: int) -> DataFrame:
    """Number the duplicates of each (`id`, `total`) and explode each copy into sequences."""
    return (
        token_counts.groupBy("id", "total")
        .count()
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("count") - 1)))
        .withColumn(
            "start",
            F.explode(F.when(F.col("total") > 0, _starts(F.col("total"), max_length))),
        )
        .withColumn(
            "length", F.least(F.col("total") - F.col("start"), F.lit(max_length))
        )
        .select("id", "copy", "start", F.col("length").cast("int"))
    )


def pack(
    documents: DataFrame,
    *,
    length: ColumnOrName = "n_tokens",
    max_length: int = 2048,
    buckets: int = 16,
    token_budget: int = 32768,
    seed: int = 0,
    id_column: str = "doc_id",
) -> DataFrame:
    """Split documents into sequences and assign them to batches. Returns one row per sequence.

    A sequence is `length` tokens of a document from offset `start`; long documents are split, not
    truncated. It occupies row `slot` of batch `batch_id`, padded to the `padded_length` of its
    `bucket`. Batch ids are consecutive from 0. A batch holds at most `token_budget` tokens
    including padding, and only the last batch of each bucket may be partial. `seed` determines the
    order within a bucket.

    Duplicate rows, such as those from source mixing, are all kept: each gets a `copy` index and is
    assigned independently. Null ids are treated like any other id. Rows without a positive length
    produce no sequences. Other columns are ignored, and empty input produces no batches.
    """
    if not 1 <= max_length <= token_budget or buckets < 1:
        raise ValueError(
            "there must be a bucket, and a batch must hold the longest sequence"
        )
    token_counts = documents.select(id_column, as_column(length).cast("long")).toDF(
        "id", "total"
    )
    sequences = stage(_split_into_sequences(token_counts, max_length))

    # Safe to collect and broadcast: the histogram and lookup table have at most `max_length` rows.
    histogram = dict(sequences.groupBy("length").count().collect())
    bucket_lookup = create_literal_df(
        documents.sparkSession,
        _assign_length_buckets(histogram, buckets, token_budget),
        "length int, bucket int, padded_length int, batch_size int, first_batch long",
    )
    sort_hash = F.xxhash64(F.lit("pack"), F.lit(seed), "id", "copy", "start")
    bucketed = sequences.join(F.broadcast(bucket_lookup), "length").withColumn(
        "draw", sort_hash
    )
    sort_columns = ["draw", "id", "copy", "start", "length"]
    return running_sum_in_hash_order(
        bucketed, "bucket", sort_columns, F.lit(1), "place"
    ).select(
        F.col("id").alias(id_column),
        "copy",
        "start",
        "length",
        "bucket",
        "padded_length",
        F.expr("first_batch + place div batch_size").alias("batch_id"),
        (F.col("place") % F.col("batch_size")).cast("int").alias("slot"),
    )


def collate(
    layout: DataFrame,
    documents: DataFrame,
    *,
    pad_id: int = 0,
    id_column: str = "doc_id",
    tokens_column: str = "token_ids",
) -> DataFrame:
    """Join tokens onto a layout: one row per `batch_id`, with `lengths` and padded `input_ids`.

    Rows of `documents` that share an id must have the same tokens. Documents are split into chunks
    before the shuffle, so no shuffled row or group is larger than a batch.
    """
    # If any document was split, the longest sequence gives the chunk size that `pack` used.
    max_length = layout.agg(F.max("length")).first()[0] or 1
    tokens = F.col("tokens")
    chunk_array = F.transform(
        F.when(F.size(tokens) > 0, _starts(F.size(tokens), max_length)),
        lambda start: F.struct(
            start.alias("start"),
            F.slice(tokens, start.cast("int") + 1, max_length).alias("piece"),
        ),
    )
    chunks = documents.select(id_column, tokens_column).toDF("id", "tokens")
    chunks = chunks.select("id", F.inline(chunk_array))
    chunks = chunks.select(F.struct("id", "start").alias("sequence"), "piece")
    chunks = chunks.dropDuplicates(["sequence"])
    keyed_layout = layout.withColumn(
        "sequence", F.struct(F.col(id_column).alias("id"), "start")
    )

    padding = F.array_repeat(F.lit(pad_id), F.col("padded_length") - F.col("length"))
    padded_row = F.struct("slot", "length", F.concat("piece", padding).alias("ids"))
    batches = keyed_layout.join(chunks, "sequence").groupBy("batch_id")
    return batches.agg(F.sort_array(F.collect_list(padded_row)).alias("rows")).select(
        "batch_id",
        F.col("rows.length").alias("lengths"),
        F.col("rows.ids").alias("input_ids"),
    )
