"""Test that length buckets minimize padding and that batching is lossless."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import corpus, edge_case_documents, generate_text
from tests.support import assert_same_rows
from tillstone.llm.length_buckets import (
    compute_bucket_boundaries,
    pack_into_buckets,
    build_padded_batches,
)
from tillstone.llm.tokenizer import Tokenizer
from tillstone.session import overridden

DOCS = [
    (doc_id, generate_text(doc_id, doc_id % 90)) for doc_id in range(300)
] + edge_case_documents()
BUCKET_OPTIONS = {"max_length": 128, "buckets": 5, "batch_tokens": 1_000}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


@pytest.fixture(scope="module")
def packed(spark, tokenizer):
    return pack_into_buckets(corpus(spark, DOCS), tokenizer, **BUCKET_OPTIONS)


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 50), min_size=1, max_size=9),
    st.integers(1, 10),
)
def test_bucket_boundaries_minimize_padding(histogram, num_buckets):
    def count_padded_tokens(boundaries) -> int:
        return sum(
            count * min(boundary for boundary in boundaries if boundary >= length)
            for length, count in histogram.items()
        )

    candidates = combinations(histogram, min(num_buckets, len(histogram)) - 1)
    actual = compute_bucket_boundaries(histogram, num_buckets)
    assert len(actual) <= num_buckets and count_padded_tokens(actual) == min(
        count_padded_tokens([*boundaries, max(histogram)]) for boundaries in candidates
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("ab's1. \n\t é📦", max_size=30), min_size=1, max_size=5
    )
)
def test_chunked_encoding_matches_full_text_encoding(tokenizer, texts):
    token_ids, counts = tokenizer.encode(pa.array(texts, pa.string()))
    expected = [
        [*tokenizer.encoding.encode_ordinary(text or ""), tokenizer.end_of_text]
        for text in texts
    ]
    assert [
        sequence.tolist() for sequence in np.split(token_ids, np.cumsum(counts)[:-1])
    ] == expected


def test_every_token_is_packed_exactly_once(packed, tokenizer):
    expected = []
    for doc_id, text in DOCS:
        token_ids = [
            *tokenizer.encoding.encode_ordinary(text or ""),
            tokenizer.end_of_text,
        ]
        expected += [
            (doc_id, start // 128, token_ids[start : start + 128])
            for start in range(0, len(token_ids), 128)
        ]
    assert_same_rows(packed.select("doc_id", "piece", "token_ids"), expected)


def test_batches_are_full_sequential_and_within_token_budget(packed):
    batches = sorted(build_padded_batches(packed, padding_id=-1).collect())
    shapes = [np.shape(batch.input_ids) for batch in batches]
    assert [batch.batch_id for batch in batches] == list(range(len(batches)))
    assert all(
        (np.array(batch.input_ids) >= 0).sum(axis=1).tolist() == batch.lengths
        for batch in batches
    )
    for (batch_size, width), (_, next_width) in zip(shapes, [*shapes[1:], (0, 0)]):
        assert batch_size == 1_000 // width or (
            batch_size < 1_000 // width and width != next_width
        )
    histogram = Counter(length for batch in batches for length in batch.lengths)
    assert sorted({width for _, width in shapes}) == compute_bucket_boundaries(
        histogram, 5
    )


def test_packing_is_independent_of_partitioning(spark, packed, tokenizer):
    expected = packed.collect()
    with overridden(spark, {"spark.sql.shuffle.partitions": 13}):
        assert_same_rows(
            pack_into_buckets(corpus(spark, DOCS[::-1]), tokenizer, **BUCKET_OPTIONS),
            expected,
        )


def test_rejects_batch_tokens_below_max_length(spark, tokenizer):
    with pytest.raises(ValueError):
        pack_into_buckets(corpus(spark, []), tokenizer, max_length=10, batch_tokens=9)
