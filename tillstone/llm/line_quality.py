"""Document quality scoring based on classifying each line as content or boilerplate.

A conditional random field labels all lines of a text jointly, so a short or unusual line tends to get the
label of its neighbours. The features describe a line's structure rather than its vocabulary, so they
transfer across languages that separate words with spaces.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.llm.batches import Columns, to_list_array, map_slices, make_text_udf
from tillstone.llm.chain_crf import ChainCrf, fit_chain_crf
from tillstone.llm.training import balanced_sample, sample_labelled_texts
from tillstone.llm.words import (
    Words,
    build_byte_mask,
    range_coverage_mask,
    first_occurrence_mask,
    concat_ranges,
    factorize_rows,
    to_utf8_buffers,
)
from tillstone.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CONTENT_SHARE = 0.5

MAX_EXAMPLES = 2_000
EXAMPLE_LINES = 32

CONTENT, BOILERPLATE = 0, 1
FEATURES = 15

_RUN_LINES = 6
_SYMBOLS = build_byte_mask(rb"[#*$%&|<>]")
_DIGITS = build_byte_mask(rb"[0-9]")
_LETTERS = build_byte_mask(rb"[A-Za-z\x80-\xFF]")
_PUNCTUATION = build_byte_mask(rb"[.,;:?]")
_EXCLAMATION_MARKS = build_byte_mask(rb"!")
_NOT_NEWLINE = build_byte_mask(rb"[^\n]")

_ASSESSMENT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>"
)


@dataclass(frozen=True)
class QualityModel:
    crf: ChainCrf
    min_content_share: float = MIN_CONTENT_SHARE

    def assess(self, text: Column | str) -> Column:
        """Return a struct of quality metrics and filter flags for each text.

        Words are split on ASCII whitespace and lines on line feeds. ``word_chars`` counts code points in words,
        ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` non-blank lines that duplicate an earlier line,
        and ``n_repeat_words`` words covered by a repeated trigram. ``base_failed`` flags too few words or too many
        repeated words. Any other text is ``kept`` if content lines hold at least ``min_content_share`` of its
        word characters. ``boilerplate_lines`` lists the zero-based line numbers classified as boilerplate.

        A null or empty text has zero counts and fails. Lines with tied scores are classified as content. Rows are
        scored independently, so duplicate rows get the same result and empty input returns an empty result.
        """
        return make_text_udf(self._assess, _ASSESSMENT_SCHEMA)(text)

    def _assess(self, texts: pa.Array) -> Columns:
        lines = _Lines(texts)
        words = lines.words
        is_boilerplate = self.crf.decode(lines.features(), lines.counts) == BOILERPLATE
        word_chars = words.total(lines.word_chars)
        n_repeat_words = words.total(lines.word_repeats)
        content_chars = lines.total(lines.of_words(lines.word_chars) * ~is_boilerplate)
        content_share = content_chars / np.maximum(word_chars, 1)
        base_failed = (words.counts < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEATED_PERCENT * words.counts
        )
        return {
            "n_words": words.counts,
            "word_chars": word_chars,
            "n_symbols": words.total(lines.bytes_in_terms(_SYMBOLS)[words.ids]),
            "n_dup_lines": lines.total(lines.duplicate),
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": ~base_failed & (content_share >= self.min_content_share),
            "content_share": content_share,
            "boilerplate_lines": to_list_array(
                lines.numbers[is_boilerplate], lines.total(is_boilerplate)
            ),
        }


def fit_quality_model(
    labelled: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Fit the model on ``text`` and ``is_content``, an array with one boolean label per line.

    Texts are split into sequences of ``EXAMPLE_LINES`` lines, and at most ``max_examples`` sequences are collected.
    Blank and unlabelled lines are skipped. With no training data, the model classifies every line as content.
    """
    rows = labelled.select("text", "is_content").dropna()
    sequences = materialize(
        map_slices(
            rows,
            _build_training_sequences,
            "features array<float>, labels array<int>, label int",
        )
    )
    sample = balanced_sample(sequences, ["features", "labels"], max_examples).toArrow()
    features, labels = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("features", "labels")
    )
    lengths = pc.list_value_length(sample["labels"]).to_numpy()
    return QualityModel(
        fit_chain_crf(
            features.reshape(-1, FEATURES).astype(float), labels, lengths, classes=2
        )
    )


def build_spliced_examples(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_EXAMPLES
) -> DataFrame:
    """Build examples for ``fit_quality_model`` from document-level ``labels`` (``doc_id`` and ``quality``).

    Lines inherit their document's label. Training on those texts directly would show no label transitions,
    so chunks of lines from at most ``max_documents`` high- and low-quality documents are shuffled together.
    """
    texts = sample_labelled_texts(docs, labels, "quality", max_documents)
    chunks_sql = f"transform(sequence(1, size(lines), {_RUN_LINES}), first -> slice(lines, first, {_RUN_LINES}))"
    with_lines = texts.withColumn("lines", F.split("text", "\n"))
    chunks = with_lines.selectExpr(
        "doc_id", "label", f"posexplode({chunks_sql}) AS (run, lines)"
    )
    hashed = chunks.withColumn("draw", F.xxhash64("doc_id", "run"))
    line_labels = F.array_repeat(F.col("label") == 1, F.size("lines")).alias("marks")
    grouped = hashed.groupBy(F.pmod("draw", F.lit(max(texts.count(), 1))))
    return grouped.agg(
        F.sort_array(F.collect_list(F.struct("draw", "lines", line_labels))).alias(
            "runs"
        )
    ).select(
        F.array_join(F.flatten("runs.lines"), "\n").alias("text"),
        F.flatten("runs.marks").alias("is_content"),
    )


def _build_training_sequences(rows: pa.RecordBatch) -> Columns:
    lines = _Lines(rows["text"])
    is_content = rows["is_content"]
    label_idx = is_content.offsets.to_numpy()[lines.owners] + lines.numbers
    labels = is_content.values.take(
        pa.array(
            label_idx, mask=label_idx >= is_content.offsets.to_numpy()[lines.owners + 1]
        )
    )
    has_label = np.asarray(labels.is_valid())
    counts = lines.total(has_label)
    lengths = np.diff(
        np.flatnonzero(
            concat_ranges(np.zeros_like(counts), counts) % EXAMPLE_LINES == 0
        ),
        append=has_label.sum(),
    )
    return {
        "features": to_list_array(
            lines.features()[has_label].ravel(), lengths * FEATURES
        ),
        "labels": to_list_array(
            np.where(np.asarray(labels.drop_null()), CONTENT, BOILERPLATE), lengths
        ),
        "label": np.zeros_like(lengths),
    }


class _Lines:
    """The non-blank lines in a slice of texts, with each line's text index (``owners``) and line ``counts`` per text."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words.of(texts)
        lines = Words.of(texts, _NOT_NEWLINE)
        first_word_idx = np.searchsorted(words.starts, lines.starts)
        has_words = np.diff(first_word_idx, append=len(words)) > 0
        self._firsts = first_word_idx[has_words]
        self.owners = lines.owners[has_words]
        self.counts = np.bincount(self.owners, minlength=len(texts))
        self.duplicate = ~first_occurrence_mask(
            factorize_rows(self.owners, lines.ids[has_words])
        )

        newline_offsets = np.flatnonzero(words.data == ord("\n"))
        newlines_before_text = np.searchsorted(newline_offsets, words.offsets)[
            self.owners
        ]
        self.numbers = (
            np.searchsorted(newline_offsets, lines.starts[has_words])
            - newlines_before_text
        )

        trigram_starts = words.windows(3)
        trigram_ids = factorize_rows(
            words.owners[trigram_starts],
            *(words.ids[trigram_starts + shift] for shift in range(3)),
        )
        repeat_starts = trigram_starts[np.bincount(trigram_ids)[trigram_ids] > 1]
        self.word_repeats = range_coverage_mask(
            repeat_starts, repeat_starts + 3, len(words)
        )
        self._term_chars = pc.utf8_length(words.terms).to_numpy()
        self.word_chars = self._term_chars[words.ids]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line integer values by text."""
        return np.bincount(self.owners, values, len(self.counts)).astype(np.int64)

    def of_words(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values by line."""
        return np.add.reduceat(values, self._firsts, dtype=np.int64)

    def bytes_in_terms(self, byte_mask: np.ndarray) -> np.ndarray:
        data, offsets = to_utf8_buffers(self.words.terms)
        return np.add.reduceat(byte_mask.take(data), offsets[:-1], dtype=np.int64)

    def features(self) -> np.ndarray:
        """Return a row of ``FEATURES`` values per line, most of them fractions of the line's words."""
        terms = self.words.terms
        ids = self.words.ids.astype(np.intp)
        word_counts = np.diff(self._firsts, append=len(ids))
        has_punctuation = self.bytes_in_terms(_PUNCTUATION) > 0
        is_capitalised = np.asarray(pc.utf8_is_title(terms))
        term_flags = (
            *(
                self.bytes_in_terms(byte_mask) > 0
                for byte_mask in (_SYMBOLS, _DIGITS, _EXCLAMATION_MARKS)
            ),
            self.bytes_in_terms(_LETTERS) == 0,
            np.asarray(pc.utf8_is_upper(terms)) & (self._term_chars > 1),
            self._term_chars <= 3,
            has_punctuation,
        )
        word_flags = (*(flag[ids] for flag in term_flags), self.word_repeats)
        adjacent_repeats = self.of_words(ids == np.roll(ids, 1)) - (
            ids[self._firsts] == ids[self._firsts - 1]
        )
        columns = (
            *(self.of_words(flag) / word_counts for flag in word_flags),
            adjacent_repeats / word_counts,
            np.log(word_counts) / 3,
            np.log(self.of_words(self.word_chars) / word_counts / 5),
            is_capitalised[ids[self._firsts]],
            has_punctuation[ids[self._firsts + word_counts - 1]],
            self.duplicate,
            np.ones(len(word_counts)),
        )
        return np.stack(columns, axis=1, dtype=np.float32)
