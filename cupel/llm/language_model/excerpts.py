"""Score texts with distributed lookups when the model is too large for a single machine.

Texts are deduplicated and hash-partitioned into chunks of bounded size. Each chunk requests the
distinct entries it needs from the shards in two rounds: first its words, then its n-grams, which
are keyed by word id. A lookup task memory-maps one shard at a time, and a scoring task holds only
the subset of the model that its chunk needs.
"""

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm.language_model.blocks import hash_records, find_run_starts, assign_shards
from cupel.llm.language_model.model import NgramModel
from cupel.llm.language_model.probabilities import SCORES_SCHEMA, Scorer, ngram_keys
from cupel.llm.language_model.tables import Shard
from cupel.llm.language_model.words import tokenize_batch
from cupel.llm.workers import chunk_ranges_by_size
from cupel.operators.ranking import first_per_key
from cupel.scratch import stage

CHUNK_BYTES = 8 << 20
LOOKUP_BATCH_SIZE = 1 << 19

# A request holds key hashes; its response holds the hash and fields of each key found in the shard.
# Messages are small when there are many shards, so they are always processed in batches.
_MESSAGE_SCHEMA = "chunk long, table long, shard long, numbers array<long>"


def _numbers(messages: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(messages["numbers"]).to_numpy().view(np.uint64)


def _to_list_array(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)), values.view(np.int64)
    )


class TableSubset:
    """The entries fetched from one model table for a single chunk."""

    def __init__(self, responses: pa.Table, table: int, width: int):
        entries = _numbers(responses.filter(pc.field("table") == table)).reshape(
            -1, 1 + width
        )
        entries = entries[np.argsort(entries[:, 0])]
        self._hashes = entries[:, 0].copy()
        # Append an all-zero sentinel row for missing keys.
        self._fields = np.vstack([entries[:, 1:], np.zeros(width, np.uint64)])

    def find(self, key_fields: Sequence[np.ndarray]) -> np.ndarray:
        indices = pc.index_in(hash_records(key_fields), pa.array(self._hashes))
        return self._fields[indices.fill_null(-1).to_numpy()].T


def _build_lookup_requests(
    model: NgramModel, chunk_id: int, table: int, key_fields: Sequence[np.ndarray]
) -> pa.Table:
    hashes = pc.unique(hash_records(key_fields)).to_numpy()
    shard_ids = assign_shards(hashes, model.tables[table].shards)
    order = np.argsort(shard_ids, kind="stable")
    starts = find_run_starts(shard_ids[order])
    columns = {
        "chunk": pa.repeat(chunk_id, len(starts)),
        "table": pa.repeat(table, len(starts)),
        "shard": shard_ids[order[starts]].astype(np.int64),
        "numbers": _to_list_array(hashes[order], starts),
    }
    return pa.table(columns)


def _lookup_in_shard(requests: pa.RecordBatch, shard: Shard) -> pa.RecordBatch:
    hashes = _numbers(requests)
    offsets = requests["numbers"].offsets.to_numpy()
    fields = shard.find(hashes)
    hit_indices = np.flatnonzero(fields.any(axis=1))
    entries = np.column_stack([hashes[hit_indices], fields[hit_indices]])
    starts = np.searchsorted(hit_indices, offsets[:-1] - offsets[0]) * entries.shape[1]
    return requests.drop_columns("numbers").append_column(
        "numbers", _to_list_array(entries.ravel(), starts)
    )


def _run_lookups(requests_df: DataFrame, model: NgramModel) -> DataFrame:
    def lookup_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shard = lru_cache(1)(
            lambda table, shard_id: model.tables[table].fetch_shard(shard_id)
        )
        for batch in batches:
            table_ids = batch["table"].to_numpy()
            shard_ids = batch["shard"].to_numpy()
            sizes = batch["numbers"].value_lengths().to_numpy()
            file_ids = shard_ids * len(model.tables) + table_ids
            for start, end in pairwise(
                [*find_run_starts(file_ids).tolist(), len(batch)]
            ):
                shard = get_shard(table_ids[start], shard_ids[start])
                for sub_start, sub_end in chunk_ranges_by_size(
                    sizes[start:end], LOOKUP_BATCH_SIZE
                ):
                    yield _lookup_in_shard(
                        batch[start + sub_start : start + sub_end], shard
                    )

    sharded_df = requests_df.repartition("table", "shard").sortWithinPartitions(
        "table", "shard"
    )
    return sharded_df.mapInArrow(lookup_partition, _MESSAGE_SCHEMA)


def score_with_distributed_lookups(
    texts_df: DataFrame, model: NgramModel, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Score the `text` of each distinct `digest` and return staged (`digest`, `scores`) rows."""
    distinct_df = stage(first_per_key(texts_df, ["digest"], ["digest"]))
    total_bytes = distinct_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    chunk_id = F.pmod(F.xxhash64("digest"), F.lit(math.ceil(total_bytes / chunk_bytes)))
    chunks = distinct_df.withColumn("chunk", chunk_id).groupBy("chunk")

    def request_words(key: tuple, chunk: pa.Table) -> pa.Table:
        hashes = [
            tokens.hashes
            for tokens in tokenize_batch(chunk["text"].combine_chunks(), chunk_bytes)
        ]
        return _build_lookup_requests(model, key[0].as_py(), 0, [np.hstack(hashes)])

    def request_ngrams(key: tuple, chunk: pa.Table, responses: pa.Table) -> pa.Table:
        vocabulary = TableSubset(responses, 0, model.vocabulary.width)
        requests = []
        for tokens in tokenize_batch(chunk["text"].combine_chunks(), chunk_bytes):
            word_ids, _ = vocabulary.find([tokens.hashes])
            for table, keys in enumerate(
                ngram_keys(tokens, word_ids, len(model.orders)), 1
            ):
                requests.append(
                    _build_lookup_requests(model, key[0].as_py(), table, keys)
                )
        return pa.concat_tables(requests)

    def score_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        subsets = [
            TableSubset(responses, i, table.width)
            for i, table in enumerate(model.tables)
        ]
        scores = Scorer(model, *subsets).score(chunk["text"].combine_chunks())
        return pa.table({"digest": chunk["digest"], "scores": scores})

    words_df = stage(
        _run_lookups(chunks.applyInArrow(request_words, _MESSAGE_SCHEMA), model)
    )
    ngram_requests_df = chunks.cogroup(words_df.groupBy("chunk")).applyInArrow(
        request_ngrams, _MESSAGE_SCHEMA
    )
    responses_by_chunk = words_df.union(_run_lookups(ngram_requests_df, model)).groupBy(
        "chunk"
    )
    output_schema = f"digest binary, scores struct<{SCORES_SCHEMA}>"
    return stage(
        chunks.cogroup(responses_by_chunk).applyInArrow(score_chunk, output_schema)
    )
