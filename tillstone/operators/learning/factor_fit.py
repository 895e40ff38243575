"""A multiplicative revenue model: store size * month seasonality * category weight.

The factors are fitted so that fitted and observed revenue totals match for every store, month and category.
Given the month and category factors, each store's factor follows directly from its total, so the number of
parameters does not depend on the number of stores. They are fitted by Newton's method, with each step solved
by conjugate gradient passes that neither reshuffle the stores nor build the full Jacobian.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.session import register_pickle_by_value
from tillstone.sources.scratch import materialize

MARGINS = ("store_id", "month", "category")
TOLERANCE = 1e-8
MAX_STEPS = 500

# Number of leading parameters (months, then the largest categories) whose interactions the preconditioner captures.
PRECONDITIONER_BLOCK_SIZE = 128


def revenue_factor_fit(sales: DataFrame) -> DataFrame:
    """Return fitted revenue and the actual-to-fitted ratio per positive cell. Absent cells are missing, not zero."""
    cells = (
        sales.filter("category IS NOT NULL AND revenue > 0")
        .groupBy(*MARGINS)
        .agg(F.sum("revenue").alias("revenue"))
    )
    # The collected list is bounded: a store has at most one cell per month and category.
    store_cells = F.collect_list(F.struct("month", "category", "revenue")).alias(
        "cells"
    )
    stores = materialize(cells.groupBy("store_id").agg(store_cells))
    margins = stores.select(F.inline("cells")).groupingSets(
        [["month"], ["category"]], "month", "category"
    )
    margin_stats = margins.agg(
        F.sum("revenue").alias("total"), F.avg("revenue").alias("mean")
    ).toArrow()
    margin_stats = margin_stats.sort_by(
        [("month", "ascending"), ("total", "descending")]
    )

    register_pickle_by_value()
    initial = _Factors(
        margin_stats.select(["month", "category"]),
        np.sqrt(margin_stats["mean"].to_numpy()),
    )
    factors = (
        _fit_factors_newton(stores, initial, margin_stats["total"].to_numpy())
        if len(margin_stats)
        else initial
    )

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fit = _Fit(batch, factors)
            columns = [
                batch["store_id"].take(fit.store),
                *batch["cells"].flatten().flatten(),
                fit.fitted,
            ]
            yield pa.record_batch(columns, [*MARGINS, "revenue", "fitted_revenue"])

    fitted = stores.mapInArrow(
        predict_batches,
        cells.withColumn("fitted_revenue", F.col("revenue")).schema.toNullable(),
    )
    return fitted.withColumn("performance_ratio", F.expr("revenue / fitted_revenue"))


@dataclass(frozen=True)
class _Factors:
    """Factor ``values`` aligned with the rows of ``names``, each of which identifies a month or a category."""

    names: pa.Table
    values: np.ndarray


class _Fit:
    """Fitted values for a batch of stores under the given factors. Derivatives are with respect to log factors."""

    def __init__(self, stores: pa.RecordBatch, factors: _Factors):
        cells = stores["cells"].flatten()
        names = factors.names
        self.store = stores["cells"].value_parent_indices().to_numpy()
        self._size = len(names)
        self._slots = [
            pc.index_in(cells.field(name), names[name]).to_numpy()
            for name in names.column_names
        ]
        self._totals = np.bincount(self.store, cells.field("revenue").to_numpy())
        weights = factors.values[self._slots].prod(axis=0)
        self.fitted = (
            weights * (self._totals / np.bincount(self.store, weights))[self.store]
        )

    def margins(self, scale: np.ndarray | float = 1.0) -> np.ndarray:
        """Return the fitted total for each month and each category."""
        return sum(
            np.bincount(indices, self.fitted * scale, self._size)
            for indices in self._slots
        )

    def slope_along(self, direction: np.ndarray) -> np.ndarray:
        """Return the directional derivative of the margins, with store factors adjusting to preserve store totals."""
        deltas = direction[self._slots].sum(axis=0)
        return self.margins(
            deltas
            - (np.bincount(self.store, self.fitted * deltas) / self._totals)[self.store]
        )

    def leading_slopes(self, count: int) -> np.ndarray:
        """Return the Jacobian of the first ``count`` margins with respect to the first ``count`` log factors."""
        size, (month_idx, category_idx) = count + 1, np.minimum(self._slots, count)
        crosstab = np.bincount(
            month_idx * size + category_idx, self.fitted, size * size
        ).reshape(size, size)
        flat_indices = (
            self.store * size + indices for indices in (month_idx, category_idx)
        )
        by_store = sum(
            np.bincount(idx, self.fitted, len(self._totals) * size)
            for idx in flat_indices
        ).reshape(-1, size)
        jacobian = (
            np.diag(by_store.sum(axis=0))
            + crosstab
            + crosstab.T
            - (by_store.T / self._totals) @ by_store
        )
        return jacobian[:count, :count]


def _fit_factors_newton(
    stores: DataFrame, factors: _Factors, totals: np.ndarray
) -> _Factors:
    block_size = min(len(totals), PRECONDITIONER_BLOCK_SIZE)
    for _ in range(MAX_STEPS):
        sums = _sum_over_stores(
            stores,
            factors,
            lambda fit: np.append(fit.margins(), fit.leading_slopes(block_size)),
        )
        fitted = sums[: len(totals)]
        jacobian = sums[len(totals) :].reshape(block_size, block_size)
        if np.abs(fitted / totals - 1).max() < TOLERANCE:
            return factors
        step = _solve_newton_step(
            stores, factors, totals - fitted, _build_preconditioner(fitted, jacobian)
        )
        # Damping prevents overshoot from any starting point and approaches a full Newton step near convergence.
        step_bound = 2 * np.ptp(step)
        factors = replace(
            factors,
            values=factors.values * np.exp(step * np.log1p(step_bound) / step_bound),
        )
    raise ArithmeticError(f"the factors did not settle in {MAX_STEPS} steps")


def _build_preconditioner(
    fitted: np.ndarray, jacobian: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a preconditioner that solves the leading block exactly and applies diagonal scaling to the rest."""
    scale = np.outer(*[fitted[: len(jacobian)] ** -0.5] * 2)
    inverse = scale * np.linalg.pinv(jacobian * scale, rcond=1e-13, hermitian=True)
    return lambda residual: np.append(
        inverse @ residual[: len(jacobian)], (residual / fitted)[len(jacobian) :]
    )


def _solve_newton_step(
    stores: DataFrame, factors: _Factors, residual: np.ndarray, precondition: Callable
) -> np.ndarray:
    """Run preconditioned conjugate gradient, one data pass per iteration, until the residual shrinks about 30-fold."""
    step, direction = np.zeros_like(residual), precondition(residual)
    norm_sq = initial_norm_sq = residual @ direction
    for _ in range(len(residual)):
        jacobian_product = _sum_over_stores(
            stores, factors, lambda fit: fit.slope_along(direction)
        )
        step_size = norm_sq / (direction @ jacobian_product)
        step = step + step_size * direction
        residual = residual - step_size * jacobian_product
        prev_norm_sq = norm_sq
        norm_sq = residual @ precondition(residual)
        if norm_sq < 1e-3 * initial_norm_sq:
            break
        direction = precondition(residual) + norm_sq / prev_norm_sq * direction
    return step


def _sum_over_stores(
    stores: DataFrame, factors: _Factors, compute_stats: Callable[[_Fit], np.ndarray]
) -> np.ndarray:
    """Sum the vectors returned by ``compute_stats`` over all stores in a single pass."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.atleast_1d(
            sum((compute_stats(_Fit(batch, factors)) for batch in batches), 0.0)
        )
        yield pa.record_batch({"entry": np.arange(len(sums)), "value": sums})

    partials = stores.mapInArrow(sum_partition, "entry bigint, value double")
    return (
        partials.groupBy("entry")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("entry")["value"]
        .to_numpy()
    )
