"""Represent the words in a batch of texts as flat arrays to avoid per-word Python code. Nulls count as empty text."""

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_byte_mask(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table marking which of the 256 byte values match a regex character class."""
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


NON_WHITESPACE_MASK = build_byte_mask(rb"[^\x20\x09-\x0D]")


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets: each text's start, followed by the end of the data."""
    binary_texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = binary_texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_texts) + 1, 8 * binary_texts.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. Inverse of ``to_utf8_buffers``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the indices covered by any of the half-open ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def factorize_rows(*columns: np.ndarray) -> np.ndarray:
    """Encode rows of 32-bit columns as integer codes in order of first appearance, using exact comparison."""
    rows = np.stack(columns, axis=1, dtype=np.int32, casting="unsafe")
    packed = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(4 * len(columns)), len(rows), [None, pa.py_buffer(rows)]
    )
    return packed.dictionary_encode().indices.to_numpy()


def first_occurrence_mask(codes: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each code from ``factorize_rows``."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash for each row of the unsigned columns. The hash depends on column order."""
    hashes = np.zeros(
        np.broadcast_shapes(*(column.shape for column in columns)), np.uint64
    )
    for column in columns:
        hashes += column
        hashes *= _HASH_MULTIPLIER
    return (hashes ^ (hashes >> np.uint64(32))) * _HASH_MULTIPLIER


@dataclass
class Words:
    """Words stored as byte ranges ``[starts, ends)`` into ``data``, with text boundaries at ``offsets``.

    Word indices are global to the batch.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        word_mask: np.ndarray = NON_WHITESPACE_MASK,
        punctuation_mask: np.ndarray | None = None,
    ) -> "Words":
        """Split texts into maximal runs of ``word_mask`` bytes. Each ``punctuation_mask`` byte is its own word."""
        data, offsets = to_utf8_buffers(texts)
        in_word = word_mask.take(data)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[offsets] = True
        if punctuation_mask is not None:
            punctuation_indices = np.flatnonzero(punctuation_mask.take(data))
            in_word[punctuation_indices] = is_boundary[punctuation_indices] = (
                is_boundary[punctuation_indices + 1]
            ) = True
        boundaries = np.flatnonzero(is_boundary)
        word_segments = np.flatnonzero(in_word[boundaries[:-1]])
        return cls(
            data, offsets, boundaries[word_segments], boundaries[word_segments + 1]
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.offsets)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    @property
    def terms(self) -> pa.Array:
        """The distinct words."""
        return self._encoded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """Each word's index into ``terms``."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def term_hashes(self) -> np.ndarray:
        """A 64-bit hash of each term, deterministic across tasks."""
        term_bytes = self.terms.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, term_bytes), np.uint64, len(term_bytes)
        )

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        words_and_gaps = from_utf8_buffers(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return words_and_gaps.take(np.arange(0, 2 * len(self), 2)).dictionary_encode()

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[self.bounds])

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def rolling_hashes(self, width: int) -> np.ndarray:
        """Hash the ``width`` words starting at each word. Hashes are valid only at the indices from ``windows``."""
        hashes = np.append(self.term_hashes[self.ids], np.zeros(width, np.uint64))
        return hash_rows(*(hashes[shift : shift + len(self)] for shift in range(width)))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Extract each text's distinct shingles. A non-empty text with fewer than ``width`` words yields one.

        Returns their start indices and their term ids as ``width`` rows, with short shingles padded with -1.
        """
        counts = self.counts
        window_starts = concat_ranges(
            self.bounds[:-1], np.maximum(counts - width + 1, counts > 0)
        )
        text_indices = self.owners[window_starts]
        ids = np.stack(
            [
                self.ids.take(window_starts + shift, mode="clip")
                for shift in range(width)
            ]
        )
        short_windows = np.flatnonzero((counts < width)[text_indices])
        ids[:, short_windows] = np.where(
            np.arange(width)[:, None] < counts[text_indices[short_windows]],
            ids[:, short_windows],
            -1,
        )
        distinct_mask = first_occurrence_mask(factorize_rows(text_indices, *ids))
        return window_starts[distinct_mask], ids.compress(distinct_mask, axis=1)
