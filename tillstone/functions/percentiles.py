"""Approximate percentiles computed with a mergeable sketch to avoid sorting each group."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The relative rank error of an estimate is at most 1 / ACCURACY.
ACCURACY = 2_000


def percentile_map(value_col: str, percentiles: Sequence[int]) -> Column:
    """Aggregate a column into a map from each integer percentile to an observed value that approximates it."""
    estimates = F.percentile_approx(
        F.col(value_col).cast("double"), [p / 100 for p in percentiles], ACCURACY
    )
    return F.map_from_arrays(F.lit(list(percentiles)), estimates)
