"""Deduplicate long word sequences within and across documents, keeping the first occurrence.

Most word windows in a corpus occur only once, and a graph of all of them would be several times the
corpus size, so they are prefiltered with minimizers (Roberts et al., 2004). Identical windows select the
same n-gram as their minimizer (seed), and adjacent windows usually do too, so the windows around a
minimizer selected only once cannot be duplicates. The remaining passages are passed to ``de_bruijn``.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.llm.batches import Columns, map_slices, make_text_udf
from tillstone.llm.de_bruijn import PASSAGE_WINDOWS, find_duplicate_windows
from tillstone.llm.words import (
    Words,
    range_coverage_mask,
    concat_ranges,
    from_utf8_buffers,
)
from tillstone.sources.scratch import materialize, working_tables

WINDOW_WORDS = 20
SEED_WORDS = 8

_DOC_SCHEMA = "doc struct<doc_id bigint, text_hash bigint>"


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, fingerprint_bits: int = 63
) -> DataFrame:
    """Remove from each ``text`` every sequence of ``window`` words that also occurs at an earlier position.

    Earlier means a smaller ``doc_id`` or a smaller offset in the same document. Duplicates are detected on
    the original input. Words are split on ASCII whitespace and compared exactly. Each output row has ``doc_id``,
    ``n_words``, ``n_removed``, ``repeats`` (possibly overlapping word ranges ``[start, end)``) and the
    remaining ``text``, in which every word keeps its trailing whitespace.

    Null text stays null and has zero words. Duplicate rows are treated as one document and get the same
    result. Null ids sort last, and texts that share an id are ordered by hash. Empty input produces an
    empty result.
    """
    doc_key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    docs = docs.select(doc_key.alias("doc"), "text")
    with working_tables(docs.sparkSession, "repeated_passages") as store:
        candidates = store(
            _find_candidate_passages(
                docs, store(_find_unique_windows(docs, window)), window
            )
        )
        sorted_candidates = candidates.orderBy(
            F.col("doc.doc_id").asc_nulls_last(), "doc.text_hash", "start"
        )
        passages = store(
            sorted_candidates.withColumn("passage", F.monotonically_increasing_id())
        )

        duplicates = find_duplicate_windows(
            passages, window, store, fingerprint_bits
        ).join(passages.drop("text"), "passage")
        span = F.expr(
            f"named_struct('start', start + offset, 'end', start + offset + length + {window - 1})"
        )
        repeats = materialize(
            duplicates.groupBy("doc").agg(
                F.sort_array(F.collect_list(span)).alias("repeats")
            )
        )

    remove_spans_udf = make_text_udf(
        _remove_spans, "n_words bigint, n_removed bigint, text string"
    )
    joined = docs.join(repeats, "doc", "left").withColumn(
        "repeats", F.coalesce("repeats", F.array())
    )
    return joined.withColumn("cut", remove_spans_udf("text", "repeats")).select(
        "doc.doc_id", "cut.*", "repeats"
    )


def _find_unique_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return the window ranges of each ``doc`` that are ``unique`` because their minimizer is selected only once."""
    ranges = map_slices(
        docs,
        lambda batch: _compute_minimizer_ranges(batch, window),
        f"{_DOC_SCHEMA}, seed bigint, start int, end int",
    )
    location_aggs = (
        F.first(name).alias(name) for name in ("doc_id", "text_hash", "start", "end")
    )
    minimizers = (
        ranges.select("doc.*", "seed", "start", "end")
        .groupBy("seed")
        .agg(F.count("*").alias("picks"), *location_aggs)
    )
    unique_ranges = minimizers.filter("picks = 1").select(
        F.struct("doc_id", "text_hash").alias("doc"), "start", "end"
    )
    # A document's minimizers are spread across all tasks, so partial aggregation before the shuffle would not help.
    return (
        unique_ranges.repartition("doc")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("start", "end")).alias("unique"))
    )


def _find_candidate_passages(
    docs: DataFrame, unique_windows: DataFrame, window: int
) -> DataFrame:
    """Return the ``text`` and starting word index of each passage of a ``doc`` that may have duplicate windows."""
    joined = docs.dropDuplicates(["doc"]).join(unique_windows, "doc", "left")
    return map_slices(
        joined,
        lambda batch: _extract_passages(batch, window),
        f"{_DOC_SCHEMA}, start bigint, text string",
    )


def _compute_minimizer_ranges(batch: pa.RecordBatch, window: int) -> Columns:
    """Return ranges of consecutive windows sharing a minimizer occurrence (the leftmost lowest-hash n-gram)."""
    words = Words.of(batch["text"])
    seed_words = min(SEED_WORDS, window)
    seed_hashes = np.append(
        words.rolling_hashes(seed_words), np.zeros(window, np.uint64)
    ).view(np.int64)
    window_starts = words.windows(window)
    minimizers = reduce(
        np.minimum,
        (
            seed_hashes[shift : shift + len(words)]
            for shift in range(window - seed_words + 1)
        ),
    )[window_starts]

    same_minimizer = (minimizers == np.roll(minimizers, 1)) & (
        minimizers != seed_hashes[window_starts - 1]
    )
    range_starts = np.flatnonzero(
        ~same_minimizer | (window_starts == words.bounds[words.owners[window_starts]])
    )
    text_indices = words.owners[window_starts[range_starts]]
    start = window_starts[range_starts] - words.bounds[text_indices]
    end = start + np.diff(range_starts, append=len(window_starts))
    return {
        "doc": batch["doc"].take(text_indices),
        "seed": minimizers[range_starts],
        "start": start,
        "end": end,
    }


def _extract_passages(batch: pa.RecordBatch, window: int) -> Columns:
    words = Words.of(batch["text"])
    window_starts = words.windows(window)
    window_starts = window_starts[
        ~_build_range_mask(words, batch["unique"])[window_starts]
    ]
    text_indices = words.owners[window_starts]
    relative_starts = window_starts - words.bounds[text_indices]

    is_passage_start = (np.diff(window_starts, prepend=-2) > 1) | (
        relative_starts % PASSAGE_WINDOWS == 0
    )
    byte_ranges = zip(
        words.starts[window_starts[is_passage_start]].tolist(),
        words.ends[window_starts[np.roll(is_passage_start, -1)] + window - 1].tolist(),
    )
    data = words.data.tobytes()
    texts = [b" ".join(data[start:end].split()) for start, end in byte_ranges]
    return {
        "doc": batch["doc"].take(text_indices[is_passage_start]),
        "start": relative_starts[is_passage_start],
        "text": texts,
    }


def _build_range_mask(words: Words, spans: pa.Array) -> np.ndarray:
    """Return a mask of the words covered by each text's list of ``[start, end)`` ranges."""
    flat_spans = spans.flatten()
    word_offsets = words.bounds[pc.list_parent_indices(spans).to_numpy()]
    return range_coverage_mask(
        word_offsets + flat_spans.field("start").to_numpy(),
        word_offsets + flat_spans.field("end").to_numpy(),
        len(words),
    )


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> Columns:
    words = Words.of(texts)
    is_removed = _build_range_mask(words, repeats)
    next_starts = np.minimum(
        np.append(words.starts, len(words.data))[1:], words.offsets[1:][words.owners]
    )
    removed_lengths = (next_starts - words.starts) * is_removed
    remaining_bytes = np.delete(
        words.data, concat_ranges(words.starts[is_removed], removed_lengths[is_removed])
    )
    cleaned_texts = from_utf8_buffers(
        remaining_bytes,
        words.offsets - np.append(0, np.cumsum(words.total(removed_lengths))),
    )
    cleaned_texts = pc.if_else(texts.is_valid(), cleaned_texts, None)
    return {
        "n_words": words.counts,
        "n_removed": words.total(is_removed),
        "text": cleaned_texts,
    }
