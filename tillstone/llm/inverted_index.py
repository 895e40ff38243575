"""A positional inverted index over a corpus, with phrase and proximity search.

The index is partitioned by document. Each row of its table is a segment: a few megabytes of
documents with the sorted positions of each of their terms. However frequent a term is, its postings
are spread across segments, and neither indexing nor searching shuffles them.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.llm.batches import Columns, to_list_array, map_slices, split_by_size
from tillstone.llm.words import Words, build_byte_mask, concat_ranges
from tillstone.operators.frames import union_all
from tillstone.operators.ordering import running_sum, with_window_measures
from tillstone.session import register_pickle_by_value
from tillstone.sources.scratch import materialize, materialize_to_parquet

SEGMENT_BYTES = 2**22
QUERY_BLOCK_BYTES = 2**23
CANDIDATES_AT_ONCE = 2**19

_TERM_BYTES = build_byte_mask(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_SEGMENT_SCHEMA = (
    "documents array<struct<row_key bigint, doc_id bigint, n_words bigint>>, "
    "terms array<string>, frequencies array<int>, postings binary"
)
_MATCH_SCHEMA = (
    "item_id string, row_key bigint, doc_id bigint, start bigint, end bigint"
)

# Segments are large rows. By default, Parquet would buffer 100 of them before checking their size.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 2**24,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
    "parquet.enable.dictionary": False,
}


def build_index(
    docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Index the ``text`` column into a new Parquet directory at ``path`` and return the stored index.

    Each row gets a unique ``row_key``, even if its ``doc_id`` is null or duplicated. Null text has no words.
    """
    keyed_docs = docs.select(
        F.monotonically_increasing_id().alias("row_key"),
        F.col("doc_id").cast("bigint"),
        "text",
    )
    return materialize_to_parquet(
        map_slices(keyed_docs, _build_segment, _SEGMENT_SCHEMA, segment_bytes),
        path,
        **_LARGE_ROW_PARQUET_OPTIONS,
    )


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``row_key``, ``doc_id`` and ``n_words`` for every indexed row, without reading any postings."""
    return index.select(F.inline("documents"))


def find_phrases(
    index: DataFrame,
    items: DataFrame,
    window: int | None = None,
    slop: int = 0,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Find every in-order occurrence of each phrase's words, allowing at most ``slop`` intervening words in total.

    A phrase is an item's ``text`` or, if ``window`` is set, each of its distinct word n-grams of that size.
    A shorter item is a single phrase, and an item without words yields none. Each match has the ``item_id``
    as a string, ``row_key``, ``doc_id`` and the shortest word range ``[start, end)`` for its start position.

    Items are broadcast in blocks of at most ``block_bytes`` plus one item, with one index scan per block.
    """
    register_pickle_by_value()
    distinct_items = (
        items.select(F.col("item_id").cast("string"), "text")
        .filter("text <> ''")
        .distinct()
    )
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    with_running_size = with_window_measures(
        distinct_items, [F.xxhash64("item_id", "text")], filled=running_sum(item_bytes)
    )
    blocks = materialize(
        with_running_size.withColumn("block", F.expr(f"filled DIV {block_bytes}"))
    )

    match_dfs = []
    for block in range((blocks.agg(F.max("block")).first()[0] or 0) + 1):
        phrases = _build_phrases(
            blocks.filter(F.col("block") == block).toArrow(), window
        )
        broadcast_phrases = index.sparkSession.sparkContext.broadcast(phrases)
        match_dfs.append(
            materialize(
                index.mapInArrow(
                    partial(_search_segments, broadcast_phrases, slop), _MATCH_SCHEMA
                )
            )
        )
        broadcast_phrases.unpersist()
    return union_all(match_dfs)


def _extract_terms(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), _TERM_BYTES)


def _build_segment(rows: pa.RecordBatch) -> Columns:
    words = _extract_terms(rows["text"])
    documents = pa.record_batch(
        {"row_key": rows["row_key"], "doc_id": rows["doc_id"], "n_words": words.counts}
    )
    postings = np.sort(_posting_sort_key(words.ids, np.arange(len(words)))).astype(
        "<u4"
    )
    return {
        "documents": to_list_array(documents.to_struct_array(), [len(rows)]),
        "terms": to_list_array(words.terms, [len(words.terms)]),
        "frequencies": to_list_array(np.bincount(words.ids), [len(words.terms)]),
        "postings": [postings.tobytes()],
    }


def _posting_sort_key(terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Build an integer key that sorts postings by term, then by position."""
    return (terms.astype(np.int64) << 32) + positions


def _build_phrases(items: pa.Table, window: int | None) -> tuple:
    """Return the items' vocabulary and per-word term ids, and each phrase's item id, start and length."""
    words = _extract_terms(items["text"].combine_chunks())
    starts = (
        words.shingles(window)[0] if window else words.bounds[:-1][words.counts > 0]
    )
    item_indices = words.owners[starts]
    lengths = np.minimum(words.counts[item_indices], window or len(words))
    return (
        words.terms,
        words.ids,
        items["item_id"].combine_chunks().take(item_indices),
        starts,
        lengths,
    )


def _search_segments(
    phrases: Broadcast, slop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    terms, term_ids, item_ids, starts, lengths = phrases.value
    for segment in (
        _Segment(batch, row) for batch in batches for row in range(len(batch))
    ):
        segment_term_ids = (
            pc.index_in(terms, segment.terms).fill_null(-1).to_numpy()[term_ids]
        )
        cumulative_missing = np.append(0, np.cumsum(segment_term_ids < 0))
        candidates = np.flatnonzero(
            cumulative_missing[starts] == cumulative_missing[starts + lengths]
        )
        for chunk in (
            candidates[bounds]
            for bounds in split_by_size(lengths[candidates], CANDIDATES_AT_ONCE)
        ):
            phrase_terms = segment_term_ids[
                concat_ranges(starts[chunk], lengths[chunk])
            ]
            for phrase, start, last in segment.matches(
                phrase_terms, lengths[chunk], slop
            ):
                yield segment.located(item_ids.take(chunk[phrase]), start, last)


class _Segment:
    """One row of the index. Positions are numbered consecutively across its documents."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        self.terms = batch["terms"][row].values.cast(pa.large_string())
        self._documents = batch["documents"][row].values
        self._bounds = np.append(
            0, np.cumsum(self._documents.field("n_words").to_numpy())
        )
        self._frequencies = batch["frequencies"][row].values.to_numpy()
        self._list_starts = np.cumsum(self._frequencies) - self._frequencies
        self._postings = np.frombuffer(
            batch["postings"][row].as_buffer(), "<u4"
        ).astype(np.int64)
        posting_terms = np.repeat(np.arange(len(self.terms)), self._frequencies)
        self._entries = np.append(
            _posting_sort_key(posting_terms, self._postings), len(self.terms) << 32
        )

    def matches(
        self, terms: np.ndarray, lengths: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the matches' phrase indices and first and last positions. ``terms`` holds the concatenated phrases."""
        phrase_offsets = np.cumsum(lengths) - lengths
        by_rarity = np.lexsort(
            (self._frequencies[terms], np.repeat(np.arange(len(lengths)), lengths))
        )
        rarest = terms[by_rarity[phrase_offsets]]
        for chunk in split_by_size(
            self._frequencies[rarest], max(CANDIDATES_AT_ONCE // (slop + 1), 1)
        ):
            # Candidate starts are the postings of a phrase's rarest term, minus that term's offset in the phrase.
            posting_counts = self._frequencies[rarest[chunk]]
            phrase = np.repeat(np.arange(chunk.start, chunk.stop), posting_counts)
            start = (
                self._postings[
                    concat_ranges(self._list_starts[rarest[chunk]], posting_counts)
                ]
                - (by_rarity[phrase_offsets] - phrase_offsets)[phrase]
            )
            for rank in range(1, lengths[chunk].max()):
                word_index = by_rarity[
                    phrase_offsets[phrase] + np.minimum(rank, lengths[phrase] - 1)
                ]
                expected_position = start + word_index - phrase_offsets[phrase]
                is_present = (
                    self._next(terms[word_index], expected_position - slop)
                    <= expected_position + slop
                )
                phrase = phrase[is_present]
                start = start[is_present]
            if slop:
                yield self._in_order(
                    terms, phrase_offsets, lengths, phrase, start, slop
                )
            else:
                yield phrase, start, start + lengths[phrase] - 1

    def located(
        self, item_ids: pa.Array, start: np.ndarray, last: np.ndarray
    ) -> pa.RecordBatch:
        """Convert matches to document-relative positions, dropping those that cross a document boundary."""
        doc_indices = np.searchsorted(self._bounds, start, "right") - 1
        documents = self._documents.take(doc_indices)
        doc_starts = self._bounds[doc_indices]
        columns = {name: documents.field(name) for name in ("row_key", "doc_id")}
        matches = pa.record_batch(
            {
                "item_id": item_ids,
                **columns,
                "start": start - doc_starts,
                "end": last + 1 - doc_starts,
            }
        )
        return matches.filter(last < self._bounds[doc_indices + 1])

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first posting at or after a position, or a value past all positions if there is none."""
        next_keys = self._entries[
            np.searchsorted(
                self._entries, _posting_sort_key(terms, np.maximum(positions, 0))
            )
        ]
        return next_keys - _posting_sort_key(terms, 0)

    def _in_order(
        self,
        terms: np.ndarray,
        phrase_offsets: np.ndarray,
        lengths: np.ndarray,
        phrase: np.ndarray,
        approx_start: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, ...]:
        """Match each phrase's words in order from every candidate start that ``slop`` allows."""
        candidates = np.stack(
            [
                np.repeat(phrase, slop + 1),
                (approx_start[:, None] - np.arange(slop + 1)).ravel(),
            ]
        )
        phrase, start = np.unique(candidates, axis=1)
        last = start - 1
        for offset in range(lengths[phrase].max(initial=0)):
            next_position = self._next(
                terms.take(phrase_offsets[phrase] + offset, mode="clip"), last + 1
            )
            last = np.where(offset < lengths[phrase], next_position, last)
            within_slop = last - start <= offset + (slop if offset else 0)
            phrase = phrase[within_slop]
            start = start[within_slop]
            last = last[within_slop]
        return phrase, start, last
