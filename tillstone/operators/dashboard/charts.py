"""Datasets for the report charts. Each has a ``label`` per data point and is sorted in plotting order."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.business import ReportPeriod
from tillstone.functions.dates import month_name
from tillstone.functions.money import MILLION, THOUSAND, mean
from tillstone.operators.frames import attach_scalar_columns, union_all
from tillstone.operators.members import activity, concentration, value
from tillstone.operators.sales import categories, trends
from tillstone.operators.sales.rollup import roll_up_sales
from tillstone.sources.scratch import materialize

# A month is flagged as a peak if it is December or its revenue exceeds this threshold.
PEAK_THRESHOLD_MILLIONS = 115

# A seasonality index outside this range is flagged as low or high season.
LOW_SEASON, HIGH_SEASON = 85, 115

# Band labels shortened to fit on a chart axis.
RECENCY_AXIS = activity.RECENCY_BANDS.labelled(
    "Active (0-30d)", "Recent (31-60d)", "At Risk (61-90d)", "Churning (90+d)"
)
TENURE_AXIS = value.TENURE_BANDS.labelled(
    "< 1 yr", "1-3 yrs", "3-5 yrs", "5-10 yrs", "10+ yrs"
)


def _to_millions(column: str) -> Column:
    return (F.col(column) / MILLION).alias("value")


def _aggregate_by_month_and_category(sales: DataFrame) -> DataFrame:
    """Materialize a rollup so time and category charts share one scan. Null revenue can't be plotted and is dropped."""
    return materialize(
        roll_up_sales(sales.filter("revenue IS NOT NULL"), "month", "category")
    )


def monthly_chart(sales: DataFrame) -> DataFrame:
    """Return monthly revenue in millions, with peak months flagged."""
    is_peak = (F.month("month") == 12) | (
        F.col("revenue") > PEAK_THRESHOLD_MILLIONS * MILLION
    )
    label = F.format_string("%04d-%02d", F.year("month"), F.month("month"))
    points = roll_up_sales(sales, "month").select(
        label.alias("label"),
        _to_millions("revenue"),
        F.when(is_peak, "peak").alias("flag"),
    )
    return points.orderBy("label")


def category_chart(sales: DataFrame) -> DataFrame:
    """Return revenue in millions and revenue share per non-null category, in descending order of revenue."""
    points = categories.category_performance(
        sales.filter("category IS NOT NULL")
    ).select(
        F.col("category").alias("label"),
        _to_millions("total_revenue"),
        F.col("revenue_share_pct").alias("share_pct"),
    )
    return points.orderBy(F.desc("value"), "label")


def tier_chart(members: DataFrame) -> DataFrame:
    """Return member count and spend in millions per non-null tier, each with its share of the total."""
    points = value.tier_analysis(
        members.filter("membership_tier IS NOT NULL")
    ).selectExpr(
        "membership_tier AS label",
        "customer_count AS members",
        "pct_of_customers AS members_pct",
        f"total_spend / {MILLION} AS spend",
        "pct_of_revenue AS spend_pct",
    )
    return points.orderBy(F.desc("spend"), "label")


def activity_chart(members: DataFrame, as_of: date) -> DataFrame:
    """Return member count and share per recency band, most recent first."""
    bands = activity.recency_bands(members, as_of, RECENCY_AXIS).orderBy("band")
    return bands.selectExpr(
        "band", "activity_status AS label", "customers AS value", "pct AS share_pct"
    )


def store_chart(sales: DataFrame) -> DataFrame:
    """Return revenue in millions per store in descending order, flagging stores above the mean."""
    totals = roll_up_sales(sales.filter("revenue IS NOT NULL"), "store_id").select(
        "store_id", "revenue"
    )
    points = attach_scalar_columns(
        totals, totals.agg(mean("revenue").alias("mean_revenue"))
    ).orderBy(F.desc("revenue"), "store_id")
    return points.select(
        F.col("store_id").cast("string").alias("label"),
        _to_millions("revenue"),
        _to_millions("mean_revenue").alias("mean_value"),
        F.expr("IF(revenue > mean_revenue, 'above', NULL) AS flag"),
    )


def pareto_chart(members: DataFrame) -> DataFrame:
    """Return the cumulative share of spend at each whole percent of members; all null if there is no spend."""
    axis = members.sparkSession.range(1, 101, numPartitions=1).selectExpr(
        "int(id) AS customers_pct"
    )
    points = axis.join(
        concentration.pareto_points(members), "customers_pct", "left"
    ).orderBy("customers_pct")
    return points.select(
        F.col("customers_pct").cast("string").alias("label"),
        F.col("cumulative_pct").alias("value"),
        F.col("customers_pct").isin(*concentration.KEY_POINTS).alias("is_key_point"),
    )


def seasonality_chart(sales: DataFrame) -> DataFrame:
    """Return the seasonality index from January to December, with low and high seasons flagged."""
    index = F.col("seasonality_index")
    flag = F.when(index < LOW_SEASON, "low").when(index > HIGH_SEASON, "high")
    points = trends.seasonality_index(sales).orderBy("month_num")
    return points.select(
        "month_num",
        month_name("month_num").alias("label"),
        index.alias("value"),
        flag.alias("flag"),
    )


def report_chart_data(
    sales: DataFrame, members: DataFrame, as_of: date
) -> list[DataFrame]:
    """Return the executive report's chart datasets in ``REPORT_CHARTS`` order."""
    monthly_sales = _aggregate_by_month_and_category(sales)
    return [
        monthly_chart(monthly_sales),
        category_chart(monthly_sales),
        tier_chart(members),
        activity_chart(members, as_of),
        store_chart(sales),
        pareto_chart(members),
        seasonality_chart(monthly_sales),
    ]


def labelled_data_points(datasets: Sequence[DataFrame]) -> DataFrame:
    """Union the labelled data points from ``report_chart_data`` into one table of chart, label, value and flag."""
    monthly, category, tiers, recency, stores, pareto, seasonality = datasets
    series = {
        "monthly": monthly,
        "category": category,
        "tier_members": tiers.withColumnRenamed("members", "value"),
        "tier_spend": tiers.withColumnRenamed("spend", "value"),
        "activity": recency,
        "store": stores,
        "pareto": pareto.filter("is_key_point"),
        "seasonality": seasonality,
    }
    return _union_chart_series(series).select("chart", "label", "value", "flag")


def extra_chart_data(
    sales: DataFrame, members: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Return data points for the long report's four additional charts, highlighting Q4 and positive growth."""
    monthly_sales = _aggregate_by_month_and_category(sales)
    series = {
        "quarterly": trends.quarterly_revenue(monthly_sales).selectExpr(
            "quarter AS label",
            f"quarterly_revenue / {MILLION} AS value",
            "quarter LIKE '%Q4' AS highlight",
        ),
        "yoy": trends.yoy_comparison(monthly_sales, period.year).select(
            month_name("month_num").alias("label"),
            F.col("yoy_growth_pct").alias("value"),
            _to_millions(f"revenue_{period.year}").alias("second_value"),
            F.expr("yoy_growth_pct > 0 AS highlight"),
        ),
        "tenure": value.tenure_analysis(members, period.as_of, TENURE_AXIS).selectExpr(
            "tenure_bucket AS label",
            "customers AS value",
            f"avg_ltv / {THOUSAND} AS second_value",
        ),
        "growth": categories.category_growth(
            monthly_sales, period.split_date
        ).selectExpr(
            "category AS label",
            "growth_rate_pct AS value",
            "growth_rate_pct > 0 AS highlight",
        ),
    }
    return (
        _union_chart_series(series)
        .select("chart", "label", "value", "second_value", "highlight")
        .fillna(False)
    )


def _union_chart_series(series: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        points.withColumn("chart", F.lit(chart)) for chart, points in series.items()
    )
