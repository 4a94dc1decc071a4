import base64
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cupel.llm.packing import collate, optimal_boundaries, pack
from cupel.llm.tokens import Tokenizer, with_token_count, with_token_ids
from cupel.sources.literals import create_literal_df
from tests.helpers import assert_rows
from tests.llm.rows import documents, with_conflicting_columns

LENGTHS_SCHEMA = "doc_id long, n_tokens long"


@pytest.fixture(scope="module")
def tokenizer(tmp_path_factory):
    """Build a toy tokenizer: IDs 0-255 are bytes and 256 is "ab", so the EOS token is 257."""
    tokens = [*(bytes([byte]) for byte in range(256)), b"ab"]
    path = tmp_path_factory.mktemp("vocabulary") / "bytes.tiktoken"
    path.write_bytes(
        b"".join(b"%b %d\n" % (base64.b64encode(t), i) for i, t in enumerate(tokens))
    )
    return Tokenizer.from_file(path)


def total_padding(histogram, boundaries):
    padded_lengths = {
        length: min(bound for bound in boundaries if bound >= length)
        for length in histogram
    }
    return sum(
        count * (padded_lengths[length] - length) for length, count in histogram.items()
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    histogram=st.dictionaries(
        st.integers(1, 40), st.integers(1, 99), min_size=1, max_size=10
    ),
    buckets=st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(buckets, len(histogram)) - 1)
    boundaries = optimal_boundaries(histogram, buckets)
    assert len(boundaries) <= buckets and boundaries == sorted(set(boundaries))
    min_padding = min(
        total_padding(histogram, [*candidate, max_length]) for candidate in candidates
    )
    assert total_padding(histogram, boundaries) == min_padding


def test_pack_assigns_each_token_once_and_fills_batches(spark):
    rng = random.Random(1)
    rows = [(i, 17 if i % 3 == 0 else int(300 ** rng.random())) for i in range(900)]
    rows += [rows[0], rows[0], (None, 70), (None, 5), (1000, 50_000)]
    lengths_df = create_literal_df(
        spark, [*rows, (1001, 0), (1002, None), (1003, -4)], LENGTHS_SCHEMA
    )
    options = {"max_length": 64, "buckets": 5, "token_budget": 200}
    layout = pack(lengths_df, **options).collect()

    chunks = [
        (i, start, min(64, n - start)) for i, n in rows for start in range(0, n, 64)
    ]
    assert Counter((row.doc_id, row.start, row.length) for row in layout) == Counter(
        chunks
    )
    assert sorted(row.copy for row in layout if row.doc_id == 0) == [0, 1, 2]
    histogram = Counter(length for _, _, length in chunks)
    min_padding = total_padding(histogram, optimal_boundaries(histogram, 5))
    assert sum(row.padded_length - row.length for row in layout) == min_padding

    batches = defaultdict(list)
    for row in layout:
        batches[row.batch_id, row.bucket, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _, _ in batches) == list(range(len(batches)))
    last_batch_by_bucket = {bucket: batch_id for batch_id, bucket, _ in sorted(batches)}
    for (batch_id, bucket, padded_length), slots in batches.items():
        assert (
            sorted(slots) == list(range(len(slots)))
            and len(slots) * padded_length <= 200
        )
        assert (
            batch_id == last_batch_by_bucket[bucket]
            or len(slots) == 200 // padded_length
        )

    assert_rows(
        pack(with_conflicting_columns(lengths_df.repartition(5)), **options), layout
    )


def test_collated_batches_preserve_all_tokens(spark, tokenizer):
    texts = {1: "abc", 2: None, 3: "", None: "é ab " * 9, 5: "x" * 16}
    tokens_df = with_token_ids(documents(spark, texts.items()), tokenizer)
    layout_df = pack(
        tokens_df, length=F.size("token_ids"), max_length=16, buckets=2, token_budget=32
    )
    collated_df = collate(layout_df, tokens_df.union(tokens_df), pad_id=-1)
    batches = {row.batch_id: row for row in collated_df.collect()}

    restored = defaultdict(list)
    for row in layout_df.orderBy("start").collect():
        input_ids = batches[row.batch_id].input_ids[row.slot]
        assert input_ids[row.length :] == [-1] * (row.padded_length - row.length)
        restored[row.doc_id] += input_ids[: batches[row.batch_id].lengths[row.slot]]
    assert restored == {
        doc_id: tokenizer.encode(text or "") for doc_id, text in texts.items()
    }
    assert (restored[1], restored[2]) == ([256, ord("c"), 257], [257])


def test_counts_tokens_in_long_whitespace_run(spark, tokenizer):
    counts_df = with_token_count(
        documents(spark, [(1, " " * 2_000_000 + "x")]), tokenizer
    )
    assert counts_df.first().n_tokens == 2_000_002


def test_empty_input_and_invalid_token_budget(spark):
    assert pack(create_literal_df(spark, [], LENGTHS_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="longest sequence"):
        pack(
            create_literal_df(spark, [], LENGTHS_SCHEMA),
            max_length=100,
            token_budget=99,
        )
