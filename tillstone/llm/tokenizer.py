"""Batch byte-pair encoding (BPE) of texts using a pretrained vocabulary."""

import base64
import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from tillstone.llm.words import Words, build_byte_mask, concat_ranges, to_utf8_buffers

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern that byte-level vocabularies expect to be applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_VISIBLE_ASCII = build_byte_mask(rb"[!-~]")


class Tokenizer:
    """BPE tokenizer whose ranks are serialized with each task, so executors don't need the ``.tiktoken`` file.

    If ``path`` is omitted, ``DEFAULT_VOCABULARY`` is loaded from the directory set in ``TOKENIZER_DIR``.
    """

    def __init__(self, path: str | None = None):
        self._listing = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_bytes()
        self.end_of_text = max(map(int, self._listing.split()[1::2])) + 1
        self.id_type = np.dtype("<u2" if self.end_of_text < 2**16 else "<u4")

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "encoding"}

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        fields = self._listing.split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        return tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_of_text`` after each text, and the token count per text.

        Tokens never cross the boundary between a visible character and a following space. Texts are split there
        and each distinct piece is encoded once, which gives the same ids as encoding each text in full.
        """
        data, offsets = to_utf8_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == ord(" ")) & _VISIBLE_ASCII.take(data[:-1])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = Words(data, offsets, boundaries[:-1], boundaries[1:])

        encoded_terms = list(
            map(
                self.encoding.encode_ordinary,
                pieces.terms.to_numpy(zero_copy_only=False),
            )
        )
        lengths = np.fromiter(map(len, encoded_terms), np.int64, len(encoded_terms))
        term_token_ids = np.fromiter(chain.from_iterable(encoded_terms), self.id_type)
        token_ids = term_token_ids[
            concat_ranges(
                (np.cumsum(lengths) - lengths)[pieces.ids], lengths[pieces.ids]
            )
        ]
        token_counts = pieces.total(lengths[pieces.ids])
        return (
            np.insert(token_ids, np.cumsum(token_counts), self.end_of_text),
            token_counts + 1,
        )
