"""Size-limited sampling of labelled rows, and the optimiser used to fit small models on the samples."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.sources.scratch import materialize

_HASH_RANGE = 2**40


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. Null ids match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def balanced_sample(
    df: DataFrame, key_columns: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows with an equal quota per non-null ``label``, keeping smaller classes in full.

    Rows are selected by a hash of ``key_columns``, so the sample is independent of partitioning and
    filtering happens map-side.
    """
    label_counts = (
        df.filter("label IS NOT NULL")
        .groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .take(max_rows)
    )
    if not label_counts:
        return df.limit(0)
    thresholds = [
        (label, _HASH_RANGE * max_rows // (len(label_counts) * count))
        for label, count in label_counts
    ]
    threshold_map = F.create_map(
        *(F.lit(value) for pair in thresholds for value in pair)
    )
    key_hash = F.pmod(F.xxhash64(*key_columns), F.lit(_HASH_RANGE))
    return (
        df.filter(key_hash < threshold_map[F.col("label")])
        .orderBy(key_hash, "label")
        .limit(max_rows)
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_rows`` documents whose ``label_column`` in ``labels`` is 0 or 1.

    Documents are deduplicated by ``doc_id``, keeping the maximum sampled label and the minimum text.
    """
    valid_labels = (
        labels.select("doc_id", F.col(label_column).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .dropna()
    )
    sampled_labels = (
        balanced_sample(valid_labels, ["doc_id"], max_rows)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    texts = (
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    return materialize(
        texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )


def minimise_with_adam(
    weights: np.ndarray,
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    steps: int,
    rate: float,
    floor: object = -np.inf,
) -> np.ndarray:
    """Minimise with Adam (Kingma and Ba, 2015) and linear learning rate decay, clipping weights below at ``floor``."""
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, steps + 1):
        grad = gradient_fn(weights)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.02 * (grad * grad - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.98**step)) + 1e-8)
        )
        weights = np.maximum(
            weights - rate * (1 - step / (steps + 1)) * direction, floor
        )
    return weights
