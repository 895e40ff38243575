"""MinHash signatures of text shingles, split into LSH bands and compressed into odd sketches.

Follows Mitzenmacher, Pagh and Pham, "Efficient estimation for high similarities using odd sketches"
(2014). Each MinHash sample flips one bit of a bitmap. Samples shared by two texts cancel out in the XOR
of their bitmaps, so its population count reflects only the samples that differ. The estimate becomes
more precise as similarity increases.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstone.llm.batches import Columns, to_list_array, make_text_udf
from tillstone.llm.words import Words, hash_rows


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    A shingle is ``shingle_words`` consecutive words, or the whole text if it is shorter. Words are split on ASCII
    whitespace and A-Z is lowercased. With the default bands, a pair exactly at the threshold has a one in two million
    chance of sharing no band, and the sketch filter rejects it with probability at most ``sketch_miss_rate``.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    band_samples: int = 6
    sketch_words: int = 16
    sketch_miss_rate: float = 1e-7

    @property
    def samples(self) -> int:
        return self.bands * self.band_samples

    @property
    def sketch_bits(self) -> int:
        return 64 * self.sketch_words

    def shingled(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        """Return the tokenized words, the distinct shingle count per text, and the term ids of those shingles."""
        words = Words.of(pc.ascii_lower(texts))
        starts, ids = words.shingles(self.shingle_words)
        return words, np.diff(np.searchsorted(starts, words.bounds)), ids

    def shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingle count per text, and a hash per shingle that is stable across tasks."""
        words, sizes, ids = self.shingled(texts)
        return sizes, hash_rows(*np.append(words.term_hashes, np.uint64(0))[ids])

    def fingerprint(self, text: Column | str) -> Column:
        """Return a struct of ``n_shingles``, LSH keys (``bands``) and ``sketch``; texts with no words get empty arrays."""
        return make_text_udf(
            self._fingerprints,
            "n_shingles bigint, bands array<bigint>, sketch array<bigint>",
        )(text)

    def estimate(self, distance: Column) -> Column:
        """Estimate the Jaccard similarity of two texts from their ``sketch_distance``."""
        differing_samples = (
            -self.sketch_bits / 4 * F.log(1 - 2 * distance / self.sketch_bits)
        )
        return F.greatest(1 - differing_samples / self.samples, F.lit(0.0))

    def distance_limit(self) -> int:
        """Return the ``sketch_distance`` a pair at the threshold exceeds with probability at most ``sketch_miss_rate``."""
        set_bit_fraction = np.arange(self.sketch_bits + 1) / self.sketch_bits

        def flip_random_bit(probs: np.ndarray) -> np.ndarray:
            return np.roll(probs * (1 - set_bit_fraction), 1) + np.roll(
                probs * set_bit_fraction, -1
            )

        match_prob, probs = self.percent / 100, (set_bit_fraction == 0).astype(float)
        for _ in range(self.samples):
            probs = match_prob * probs + (1 - match_prob) * flip_random_bit(
                flip_random_bit(probs)
            )
        return int(np.searchsorted(np.cumsum(probs), 1 - self.sketch_miss_rate))

    def _fingerprints(self, texts: pa.Array) -> Columns:
        sizes, hashes = self.shingle_hashes(texts)
        has_shingles = sizes > 0
        seeds = np.arange(1, self.samples + 1, dtype=np.uint64)

        # Multiplying by an odd number permutes the odd 32-bit integers.
        keys = _high_bits_as_odd(hashes)
        offsets = (np.cumsum(sizes) - sizes)[has_shingles]
        min_hashes = [
            np.minimum.reduceat(keys * factor, offsets)
            for factor in _high_bits_as_odd(hash_rows(seeds))
        ]
        signatures = hash_rows(seeds, np.stack(min_hashes, axis=1))

        bands = hash_rows(*np.split(signatures, self.band_samples, axis=1))
        bit_idx = ((signatures >> np.uint64(32)) % np.uint64(self.sketch_bits)).astype(
            np.int64
        )
        sketches = np.zeros((len(signatures), self.sketch_words), np.int64)
        np.bitwise_xor.at(
            sketches,
            (np.arange(len(signatures))[:, None], bit_idx >> 6),
            1 << (bit_idx & 63),
        )
        return {
            "n_shingles": sizes,
            "bands": to_list_array(
                bands.view(np.int64).ravel(), has_shingles * self.bands
            ),
            "sketch": to_list_array(sketches.ravel(), has_shingles * self.sketch_words),
        }


def sketch_distance(left: Column | str, right: Column | str) -> Column:
    """Return the Hamming distance between two sketches."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: F.bit_count(a.bitwiseXOR(b))),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def _high_bits_as_odd(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
