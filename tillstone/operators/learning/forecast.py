"""Monthly revenue forecasts per store and category: level * monthly chain factor * category seasonality."""

from collections.abc import Mapping, Sequence
from datetime import date
from statistics import median

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstone.business import month_start
from tillstone.functions.binding import let
from tillstone.functions.money import mean
from tillstone.operators.joins import salted_join
from tillstone.operators.sales.rollup import roll_up_sales
from tillstone.sources.scratch import materialize

# Clip each month's ratio to its series median to this range to limit the influence of outliers.
LEAST_RATIO, GREATEST_RATIO = 0.25, 3.0

# Shrink category seasonality towards the chain's by adding this many pseudo-stores that follow the chain pattern.
PRIOR_STORES = 3


def revenue_forecast(
    sales: DataFrame, first_month: date, horizon_months: int = 3
) -> DataFrame:
    """Forecast revenue from ``first_month`` using only earlier months, alongside actuals and a mean baseline.

    Each series is a (store, category) pair with at most one value per month. Seasonality is pooled
    across all stores, so a short series only needs enough history to estimate its own level.
    """
    target_months = [
        month_start(first_month, offset) for offset in range(horizon_months)
    ]
    is_past = f"month < DATE '{first_month}'"
    series = materialize(
        roll_up_sales(
            sales.filter("category IS NOT NULL AND revenue IS NOT NULL"),
            "store_id",
            "category",
            "month",
        )
        .groupBy("store_id", "category")
        .agg(
            F.expr(
                f"collect_list(struct(month, revenue)) FILTER (WHERE {is_past}) AS history"
            ),
            F.expr(
                f"map_from_entries(collect_list(struct(month, revenue)) FILTER (WHERE NOT {is_past})) AS actuals"
            ),
            mean("revenue", is_past).alias("baseline_revenue"),
        )
        .filter("baseline_revenue IS NOT NULL")
    )
    ratios = materialize(_aggregate_revenue_ratios(series))
    observed = dict(
        ratios.groupBy("month").agg(F.expr("sum(ratio_sum) / sum(stores)")).collect()
    )
    chain_factors = _build_factor_map(
        {**observed, **_project_chain_factors(observed, target_months)}
    )

    def get_multiplier(month: Column) -> Column:
        seasonality = F.try_element_at("seasons", F.month(month))
        return F.coalesce(
            F.try_element_at(chain_factors, month), F.lit(1.0)
        ) * F.coalesce(seasonality, F.lit(1.0))

    level = _median(
        F.transform(
            "history",
            lambda record: record["revenue"] / get_multiplier(record["month"]),
        )
    )
    return (
        salted_join(
            series,
            _estimate_category_seasonality(ratios, chain_factors),
            "category",
            ["store_id"],
            "left",
        )
        .withColumn("level", F.greatest(level, F.lit(0.0)))
        .withColumn("month", F.explode(F.lit(target_months)))
        .select(
            "store_id",
            "category",
            "month",
            F.try_element_at("actuals", "month").alias("actual_revenue"),
            "baseline_revenue",
            (F.col("level") * get_multiplier(F.col("month"))).alias("forecast_revenue"),
        )
    )


def _median(values: Column) -> Column:
    def median_of_sorted(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        return (
            F.get(sorted_values, F.shiftright(size - 1, 1))
            + F.get(sorted_values, F.shiftright(size, 1))
        ) / 2

    return let(F.sort_array(values), median_of_sorted)


def _aggregate_revenue_ratios(series: DataFrame) -> DataFrame:
    """Count stores and sum their clipped revenue-to-median ratios per category and month."""
    return (
        series.select(
            "category", _median(F.col("history.revenue")).alias("typical"), "history"
        )
        .select("category", "typical", F.inline("history"))
        .filter("typical > 0 AND revenue > 0")
        .groupBy("category", "month")
        .agg(
            F.count("*").alias("stores"),
            F.expr(
                f"sum(least(greatest(revenue / typical, {LEAST_RATIO}), {GREATEST_RATIO})) AS ratio_sum"
            ),
        )
    )


def _project_chain_factors(
    observed: Mapping[date, float], target_months: Sequence[date]
) -> dict[date, float]:
    """Project chain factors as the prior-year factor times median YoY growth, falling back to the median factor."""
    prior_year = {month_start(month, 12): factor for month, factor in observed.items()}
    yoy_ratios = [
        factor / prior_year[month]
        for month, factor in observed.items()
        if month in prior_year
    ]
    growth = median(yoy_ratios or [1.0])
    median_factor = median(observed.values() or [1.0])
    return {
        month: prior_year[month] * growth if month in prior_year else median_factor
        for month in target_months
    }


def _estimate_category_seasonality(
    ratios: DataFrame, chain_factors: Column
) -> DataFrame:
    """Estimate each category's ``seasons``, a map from calendar month to seasonal index relative to the chain."""
    calendar_months = ratios.groupBy(
        "category", F.month("month").alias("month_num")
    ).agg(
        F.sum(F.col("ratio_sum") / F.try_element_at(chain_factors, "month")).alias(
            "departure"
        ),
        F.sum("stores").alias("stores"),
    )
    category_window = Window.partitionBy("category")
    mean_ratio = F.sum("departure").over(category_window) / F.sum("stores").over(
        category_window
    )
    seasonal_index = (F.col("departure") / mean_ratio + PRIOR_STORES) / (
        F.col("stores") + PRIOR_STORES
    )
    by_category = calendar_months.withColumn("season", seasonal_index).groupBy(
        "category"
    )
    return materialize(
        by_category.agg(
            F.expr(
                "map_from_entries(collect_list(struct(month_num, season))) AS seasons"
            )
        )
    )


def _build_factor_map(factors: Mapping[date, float]) -> Column:
    entries = ", ".join(
        f"DATE '{month}', {factor!r}D" for month, factor in factors.items()
    )
    return F.expr(f"map({entries})")
