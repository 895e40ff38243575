"""Language identification with a small byte-level convolutional network.

Filters of several widths slide over a fixed-length window of lowercased UTF-8. Their activations are
max-pooled, and a softmax layer converts them to probabilities (Kim, 2014; Zhang et al., 2015).
Bytes are one-hot encoded, so each activation is a sum of table lookups and needs no multiplication.
Windows cover the whole text, and its prediction is the average of their probabilities.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.llm.batches import Columns, make_text_udf
from tillstone.llm.training import balanced_sample, minimise_with_adam
from tillstone.llm.words import concat_ranges, to_utf8_buffers

UNDETERMINED = "und"
MAX_EXAMPLES = 8_000

WINDOW_BYTES = 64
FILTER_WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 24

# Windows overlap just enough for the widest filter to be applied at every position in a text.
_STRIDE = WINDOW_BYTES - max(FILTER_WIDTHS) + 1
_PADDING = 0xFF
_EXCERPT_CHARS = 512
_BATCH_WINDOWS = 128
_TAPS = sum(FILTER_WIDTHS)
_FEATURES = len(FILTER_WIDTHS) * FILTERS_PER_WIDTH


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN with flat ``weights``: a lookup table per filter tap, then the softmax layer and its bias."""

    weights: np.ndarray

    @classmethod
    def initial(cls, num_classes: int, rng: np.random.Generator) -> "ByteNetwork":
        num_weights = _TAPS * 256 * FILTERS_PER_WIDTH + (_FEATURES + 1) * num_classes
        return cls(rng.normal(0, 0.05, num_weights).astype(np.float32))

    @property
    def filters(self) -> list[np.ndarray]:
        tables = self.weights[: _TAPS * 256 * FILTERS_PER_WIDTH].reshape(
            _TAPS, 256, FILTERS_PER_WIDTH
        )
        return np.split(tables, np.cumsum(FILTER_WIDTHS)[:-1])

    @property
    def dense(self) -> np.ndarray:
        return self.weights[_TAPS * 256 * FILTERS_PER_WIDTH :].reshape(
            _FEATURES + 1, -1
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities for each column of ``windows``."""
        return self._softmax(self._pooled(self._responses(windows)))

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean cross-entropy. Max pooling backpropagates only to each filter's argmax."""
        activations = self._responses(windows)
        pooled = self._pooled(activations)
        logit_grads = self._softmax(pooled)
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)

        grads = ByteNetwork(np.zeros_like(self.weights))
        grads.dense[:-1], grads.dense[-1] = pooled.T @ logit_grads, logit_grads.sum(
            axis=0
        )
        pooled_grads = np.split(
            (logit_grads @ self.dense[:-1].T) * (pooled > 0), len(FILTER_WIDTHS), axis=1
        )
        for tables, activation, pooled_grad in zip(
            grads.filters, activations, pooled_grads
        ):
            max_positions = activation.argmax(axis=0)
            for shift, table in enumerate(tables):
                input_bytes = windows[
                    max_positions + shift, np.arange(len(labels))[:, None]
                ]
                np.add.at(
                    table, (input_bytes, np.arange(FILTERS_PER_WIDTH)), pooled_grad
                )
        return grads.weights

    def _responses(self, windows: np.ndarray) -> list[np.ndarray]:
        activations = []
        for tables in self.filters:
            num_positions = len(windows) - len(tables) + 1
            activation = tables[0].take(windows[:num_positions], axis=0)
            for shift in range(1, len(tables)):
                activation += tables[shift].take(
                    windows[shift : shift + num_positions], axis=0
                )
            activations.append(activation)
        return activations

    @staticmethod
    def _pooled(activations: list[np.ndarray]) -> np.ndarray:
        return np.maximum(
            np.hstack([activation.max(axis=0) for activation in activations]), 0
        )

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.dense[:-1] + self.dense[-1]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: ByteNetwork

    def identify(self, text: Column | str) -> Column:
        """Return a struct with the whole text's most likely language (``lang_pred``) and its probability (``score``).

        Ties are broken alphabetically. Text that is null or has no letters gets ``und`` with score 0, as does
        every text if the model was trained on no languages. Rows are scored independently, so duplicate rows
        get the same result and empty input gives empty output.
        """
        return make_text_udf(self._identify, "lang_pred string, score double")(text)

    def _identify(self, texts: pa.Array) -> Columns:
        windows = _Windows(texts)
        scores = np.zeros((len(texts), len(self.languages) + 1))
        for start in range(
            0, len(windows.owners) if self.languages else 0, _BATCH_WINDOWS
        ):
            batch = slice(start, start + _BATCH_WINDOWS)
            weighted_probs = (
                self.network.probabilities(windows.read(batch))
                * windows.sizes[batch, None]
            )
            np.add.at(scores[:, 1:], windows.owners[batch], weighted_probs)

        scores *= np.asarray(pc.match_substring_regex(texts, r"\pL").fill_null(False))[
            :, None
        ]
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            scores.argmax(axis=1)
        )
        return {
            "lang_pred": predictions,
            "score": scores.max(axis=1) / np.maximum(scores.sum(axis=1), 1e-9),
        }


def fit_language_model(
    docs: DataFrame, max_examples: int = MAX_EXAMPLES, steps: int = 500
) -> LanguageModel:
    """Train a language classifier on ``text`` and ``lang``, skipping rows with no language or no letters.

    Training uses at most ``max_examples`` texts, taking one excerpt from each at a hash-derived
    offset. Languages are balanced in the sample and drawn with equal probability in every training batch.
    """
    labelled = docs.select("text", F.col("lang").cast("string").alias("label"))
    max_offset = F.greatest(F.length("text") - _EXCERPT_CHARS, F.lit(0))
    excerpt = F.substring(
        "text", (F.pmod(F.hash("text"), max_offset + 1) + 1), F.lit(_EXCERPT_CHARS)
    )
    sample = balanced_sample(labelled, ["text"], max_examples).filter(
        F.col("text").rlike(r"\p{L}")
    )
    examples = sample.select(excerpt.alias("text"), "label").toArrow()

    rng = np.random.default_rng(0)
    languages, labels = np.unique(
        np.array(examples["label"].to_pylist(), object), return_inverse=True
    )
    network = ByteNetwork.initial(len(languages), rng)
    if not len(examples):
        return LanguageModel((), network)

    windows = _Windows(examples["text"].combine_chunks())
    labels = labels[windows.owners]
    sampling_probs = (
        windows.sizes / np.bincount(labels, windows.sizes)[labels] / len(languages)
    )
    batches = iter(rng.choice(len(labels), (steps, _BATCH_WINDOWS), p=sampling_probs))

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        batch = next(batches)
        # Short texts and the ends of long ones produce padded windows, so truncate about a third to match.
        truncated_sizes = np.minimum(
            windows.sizes[batch], rng.integers(8, 3 * WINDOW_BYTES, len(batch))
        )
        return ByteNetwork(weights).gradient(
            windows.read(batch, truncated_sizes), labels[batch]
        )

    return LanguageModel(
        tuple(languages),
        ByteNetwork(
            minimise_with_adam(network.weights, compute_gradient, steps, rate=0.02)
        ),
    )


class _Windows:
    """Sliding byte windows over texts. ``owners`` holds each window's text index and ``sizes`` its byte length."""

    def __init__(self, texts: pa.Array):
        self._data, offsets = to_utf8_buffers(pc.utf8_lower(texts))
        counts = -(-np.diff(offsets) // _STRIDE)
        self.owners = np.repeat(np.arange(len(texts)), counts)
        self._starts = offsets[self.owners] + _STRIDE * concat_ranges(
            np.zeros_like(counts), counts
        )
        self.sizes = np.minimum(offsets[self.owners + 1] - self._starts, WINDOW_BYTES)

    def read(
        self, indices: slice | np.ndarray, sizes: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the selected windows as matrix columns, padded with a byte that never occurs in UTF-8."""
        positions = np.arange(WINDOW_BYTES)[:, None]
        byte_values = self._data.take(self._starts[indices] + positions, mode="clip")
        return np.where(
            positions < (self.sizes[indices] if sizes is None else sizes),
            byte_values,
            _PADDING,
        ).astype(np.intp)
