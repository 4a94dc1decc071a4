import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from cupel.llm import queries
from cupel.llm.language_model import (
    NgramModel,
    blocks,
    excerpts,
    score_texts,
    train_model,
)
from cupel.llm.language_model.routing import ShuffleRoute
from cupel.llm.language_model.tables import ShardedTable
from tests.helpers import assert_rows
from tests.llm.rows import (
    assert_columns_preserved,
    documents,
    get_physical_plan,
    generate_text,
    read_source_rows,
    with_conflicting_columns,
)

START, END = object(), object()


def tokenize(text):
    return [*(text or "").encode().lower().split(), END]


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts, order):
        self.order = order
        counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        for n in range(order - 1, 0, -1):
            counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
        self.words = len(counts[1])
        self.discounts = {
            n: self.estimate(ngram_counts) for n, ngram_counts in counts.items()
        }
        self.followers = defaultdict(dict)
        for ngram_counts in counts.values():
            for ngram, count in ngram_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count

    def ngrams(self, text):
        padded = [START] * (self.order - 1) + tokenize(text)
        return zip(*(padded[offset:] for offset in range(self.order)))

    @staticmethod
    def estimate(counts):
        histogram = Counter(counts.values())
        if all(histogram[k] for k in (1, 2, 3, 4)):
            y = histogram[1] / (histogram[1] + 2 * histogram[2])
            discounts = [
                k - (k + 1) * y * histogram[k + 1] / histogram[k] for k in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def probability(self, ngram):
        if not ngram:
            return 1 / (self.words + 1)
        backoff_prob = self.probability(ngram[1:])
        followers = self.followers.get(ngram[:-1])
        if not followers:
            return backoff_prob
        discounts = self.discounts[len(ngram)]
        count = followers.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(freq, 3)] for freq in followers.values())
        return (count - discounts[min(count, 3)] + discount_mass * backoff_prob) / sum(
            followers.values()
        )

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))


def scores(spark, model, texts):
    scored_df = score_texts(documents(spark, enumerate(texts)), model)
    return sorted(scored_df.collect())


@pytest.fixture(scope="module")
def training_texts():
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randrange(60), 300) for _ in range(120)]
    return [
        *texts,
        *texts[:3],
        None,
        "",
        " \t\n",
        "W1\x0bW2\x0c</s>  <s>",
        "É é\xa0x",
        "w1 " * 900,
    ]


@pytest.fixture(scope="module")
def trigrams(spark, training_texts):
    return train_model(documents(spark, enumerate(training_texts)), task_records=1500)


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_model(spark, training_texts, order):
    model = train_model(
        documents(spark, enumerate(training_texts)), order=order, task_records=1500
    )
    reference = ReferenceKneserNeyModel(training_texts, order)
    rng = random.Random(2)
    texts = [
        *training_texts[-12:],
        *(generate_text(rng, 40, 600) for _ in range(10)),
        "new words",
    ]

    assert model.orders[0].shards > 1
    assert model.tokens == sum(len(tokenize(text)) for text in training_texts)
    assert model.distinct_tokens == reference.words
    for row in scores(spark, model, texts):
        assert row.n_tokens == len(tokenize(row.text))
        assert row.log10_probability == pytest.approx(
            reference.score(row.text), rel=1e-9
        )
        assert row.perplexity == pytest.approx(
            10 ** (-row.log10_probability / row.n_tokens)
        )


def test_multi_hop_shuffle_produces_same_model(spark, trigrams, training_texts):
    corpus_df = documents(spark, enumerate(training_texts))
    multi_hop_model = train_model(corpus_df, task_records=700, fan_out=2)
    assert (
        multi_hop_model.orders[0].shards > 4 and multi_hop_model.vocabulary.shards > 2
    )
    assert multi_hop_model.discounts == trigrams.discounts
    assert_rows(
        score_texts(corpus_df, multi_hop_model),
        score_texts(corpus_df, trigrams).collect(),
    )


def test_shuffle_bounds_fan_out_and_skew_with_many_shards():
    route = ShuffleRoute(
        key_fields=1, width=2, shards=101, task_records=1000, fan_out=8
    )
    keys = np.arange(route.shards * route.task_records, dtype=np.uint64)
    shard_blocks = np.hsplit(np.stack([keys, np.ones_like(keys)]), route.shards)
    for stride in route.strides:
        batches = [
            blocks.partition_block(block, 1, route.shards, stride, i)
            for i, block in enumerate(shard_blocks)
        ]
        assert max(map(len, batches)) <= route.fan_out + 1
        map_output = pa.Table.from_batches(batches).combine_chunks()
        partitions = (
            map_output.filter(pc.field("shard") == shard)
            for shard in range(route.shards)
        )
        shard_blocks = [
            route.receive(partition.to_batches())[1] for partition in partitions
        ]
        assert max(block.shape[1] for block in shard_blocks) < 1.5 * route.task_records

    assert sorted(np.hstack(shard_blocks).T.tolist()) == [
        [key, 1] for key in range(len(keys))
    ]
    for shard, block in enumerate(shard_blocks):
        assert set(
            blocks.assign_shards(blocks.hash_records(block[:1]), route.shards)
        ) == {shard}


@pytest.mark.parametrize(
    "context", [(START, START), (b"w1", b"w2"), (b"new", b"w1"), (b"a", b"b")]
)
def test_reference_probabilities_sum_to_one(training_texts, context):
    reference = ReferenceKneserNeyModel(training_texts, 3)
    vocabulary = [*reference.followers[()], b"unknown"]
    assert sum(
        reference.probability((*context, word)) for word in vocabulary
    ) == pytest.approx(1)


def test_training_word_order_has_lower_perplexity(spark, trigrams, training_texts):
    text = max(training_texts[:100], key=len)
    original, reordered, unknown = scores(
        spark, trigrams, [text, " ".join(reversed(text.split())), "quite other words"]
    )
    assert original.perplexity < reordered.perplexity < unknown.perplexity
    assert original.unigram_log10_probability == pytest.approx(
        reordered.unigram_log10_probability
    )
    assert (unknown.n_tokens, unknown.n_known) == (4, 1)


def test_long_text_is_scored_without_truncation(spark, trigrams):
    (row,) = scores(spark, trigrams, ["w1 w2 " * 800_000 + "unseen"])
    assert (row.n_tokens, row.n_known) == (1_600_002, 1_600_001)
    assert math.isfinite(row.log10_probability)


def test_scoring_avoids_shuffle_and_preserves_columns(spark, trigrams):
    scored_df = score_texts(
        with_conflicting_columns(documents(spark, [(None, None)] * 2)), trigrams
    )
    assert "Exchange" not in get_physical_plan(scored_df)
    assert_columns_preserved(scored_df)


def test_distributed_lookups_match_memory_mapped_scores(
    spark, trigrams, training_texts
):
    texts = [
        *training_texts[100:],
        training_texts[100],
        "unseen words",
        "w1 unseen w2 w1",
    ]
    docs_df = with_conflicting_columns(documents(spark, enumerate(texts)))
    distributed_df = score_texts(
        docs_df, trigrams, max_mapped_bytes=trigrams.stored_bytes - 1
    )
    assert "ArrowEvalPython" not in get_physical_plan(distributed_df)
    assert_rows(distributed_df, score_texts(docs_df, trigrams).collect())

    keyed_df = documents(spark, enumerate(training_texts[:20]))
    keyed_df = keyed_df.selectExpr("binary(string(doc_id)) AS digest", "text")
    chunked_df = excerpts.score_with_distributed_lookups(
        keyed_df, trigrams, chunk_bytes=500
    )
    assert_rows(
        chunked_df.select("digest", "scores.*"), score_texts(keyed_df, trigrams)
    )


def test_empty_inputs(spark, trigrams):
    assert scores(spark, trigrams, []) == []
    assert (
        score_texts(documents(spark, []), trigrams, max_mapped_bytes=0).collect() == []
    )
    (row,) = scores(spark, train_model(documents(spark, [])), ["any text"])
    assert (row.n_known, row.log10_probability, row.unigram_log10_probability) == (
        0,
        0,
        0,
    )


def test_saved_model_round_trips_and_is_not_overwritten(spark, tmp_path):
    model_dir = str(tmp_path / "a model")
    corpus_df = documents(spark, [(1, "a b a b c")])
    model = train_model(corpus_df, model_dir)
    assert NgramModel.load(spark, model_dir) == model
    assert scores(spark, model, ["a b"])[0].n_known == 3
    with pytest.raises(FileExistsError):
        train_model(corpus_df, model_dir)


def test_unmounted_tables_are_copied_to_executors(spark, trigrams):
    class RemoteTable(ShardedTable):
        def is_mounted(self):
            return False

    remote_model = replace(
        trigrams,
        vocabulary=RemoteTable(**vars(trigrams.vocabulary)),
        orders=[RemoteTable(**vars(table)) for table in trigrams.orders],
    )
    assert scores(spark, remote_model, ["w1 w2 w3"]) == scores(
        spark, trigrams, ["w1 w2 w3"]
    )


@pytest.mark.parametrize("size", [0, 1, 17, 50_000])
def test_lookup_finds_only_stored_keys_after_shard_rewrite(tmp_path, size):
    keys = np.arange(size + 1000, dtype=np.uint64)
    hashes, block = blocks.sum_by_key(np.stack([keys, keys % 700 + 1])[:, :size], 1)
    table = ShardedTable(tmp_path.as_uri(), "numbers", shards=3, width=1)
    for shard in (0, 1, 2, 1):
        shard_mask = blocks.assign_shards(hashes, 3) == shard
        table.write(shard, hashes[shard_mask], block[1:, shard_mask])
    (values,) = table.open().find([keys])
    assert values.tolist() == np.where(keys < size, keys % 700 + 1, 0).tolist()


def test_partitioning_and_merging_blocks_preserves_counts():
    block = np.random.default_rng(3).integers(0, 40, (3, 5000)).astype(np.uint64)
    block[0] = block[0] * 0x0FFFFFFFFFFFFFFF
    expected = Counter()
    for key1, key2, count in block.T.tolist():
        expected[key1, key2] += count
    batches = [blocks.partition_block(chunk, 2, 7) for chunk in np.hsplit(block, 5)]
    _, merged = blocks.merge_shard_blocks(batches, 2, 3, buffer_records=300)
    assert {(key1, key2): count for key1, key2, count in merged.T.tolist()} == dict(
        expected
    )


def test_query_fits_on_train_split_and_beats_unigram_baseline_on_holdout(
    spark, source_dir
):
    doc_tokens = {
        i: tokenize(text)
        for i, text in read_source_rows(source_dir, "documents", "doc_id", "text")
    }
    held_out_ids = {
        doc_id for doc_id in doc_tokens if crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token
        for i, tokens in doc_tokens.items()
        if i not in held_out_ids
        for token in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            doc_id in held_out_ids,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),
        )
        for doc_id, tokens in doc_tokens.items()
    ]
    scored_df = queries.language_model_scores(spark, source_dir)
    assert_rows(scored_df.drop("score", "perplexity"), expected)
    model_score, baseline_score = (
        scored_df.filter("held_out").groupBy().sum("score", "base_score").first()
    )
    assert baseline_score < model_score < 0
