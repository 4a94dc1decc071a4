"""Compute the probability and perplexity of texts under a stored model."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm.columns import unique_column_name, expand_struct
from cupel.llm.language_model.excerpts import score_with_distributed_lookups
from cupel.llm.language_model.model import NgramModel
from cupel.llm.language_model.probabilities import SCORES_SCHEMA, Scorer
from cupel.llm.workers import ship_package, sanitize_text

# Maximum model size to memory-map in full on every executor; it should fit in the page cache.
MAX_MAPPED_BYTES = 16 << 30


def score_texts(
    documents: DataFrame,
    model: NgramModel,
    text_column: str = "text",
    max_mapped_bytes: int = MAX_MAPPED_BYTES,
) -> DataFrame:
    """Add each text's total `log10_probability` and per-token `perplexity`.

    `n_tokens` counts the words plus the end-of-text token, and `n_known` counts the in-vocabulary
    tokens. Out-of-vocabulary words get a share of the unigram discount mass.
    `unigram_log10_probability` is a baseline that ignores context and uses additively smoothed word
    counts. A null or empty text is scored as a single end-of-text token, and duplicate rows get
    identical scores.

    Models of up to `max_mapped_bytes` are memory-mapped by every worker, which avoids a shuffle.
    Larger models use distributed lookups against their shards and produce the same scores. In both
    cases, empty input yields no rows, and only columns that share a name with a score are replaced.
    """
    spark = documents.sparkSession
    text = sanitize_text(text_column)
    ship_package(spark)
    if model.stored_bytes > max_mapped_bytes:
        digest_column = unique_column_name(documents, "digest")
        scores_column = unique_column_name(documents, "scores")
        keyed_df = documents.withColumn(digest_column, F.unhex(F.sha2(text, 256)))
        scores_df = score_with_distributed_lookups(
            keyed_df.select(digest_column, text).toDF("digest", "text"), model
        )
        joined_df = keyed_df.join(
            scores_df.toDF(digest_column, scores_column), digest_column, "left"
        )
        return expand_struct(joined_df, F.col(scores_column)).drop(
            digest_column, scores_column
        )

    for table in (model.vocabulary, model.orders[0]):
        table.distribute(spark)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            Scorer(model, *(table.open() for table in model.tables)).score, batches
        )

    return expand_struct(documents, F.arrow_udf(score, SCORES_SCHEMA)(text))
