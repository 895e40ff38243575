"""Property-based tests comparing flattened word arrays with a plain Python reference."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillstone.llm.batches import split_by_size
from tillstone.llm.words import Words

TEXTS = st.lists(st.none() | st.text("ab é📦\n\t ", max_size=20), max_size=6)
FAST_SETTINGS = settings(max_examples=150, deadline=None, database=None)


@FAST_SETTINGS
@given(TEXTS, st.integers(1, 4))
def test_words_and_shingles_match_python_split(texts, width):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected_words = [
        [word.decode() for word in (text or "").encode().split()] for text in texts
    ]
    terms = words.terms.to_pylist()
    assert [terms[term_id] for term_id in words.ids] == [
        word for doc_words in expected_words for word in doc_words
    ]
    assert words.counts.tolist() == list(map(len, expected_words))

    starts, ids = words.shingles(width)
    actual_shingles = [
        (doc_index, *(terms[n] for n in row if n >= 0))
        for doc_index, row in zip(words.owners[starts], ids.T)
    ]
    expected_shingles = {
        (doc_index, *doc_words[start : start + width])
        for doc_index, doc_words in enumerate(expected_words)
        for start in range(max(len(doc_words) - width + 1, bool(doc_words)))
    }
    assert sorted(actual_shingles) == sorted(expected_shingles)


@FAST_SETTINGS
@given(st.lists(st.integers(0, 30)), st.integers(1, 20))
def test_batches_cover_all_items_and_split_at_target_size(sizes, target_size):
    batches = [
        sizes[batch_slice]
        for batch_slice in split_by_size(
            pa.array(sizes, pa.int64()).to_numpy(), target_size
        )
    ]
    assert [size for batch in batches for size in batch] == sizes
    assert all(batch and sum(batch[:-1]) < target_size for batch in batches)
