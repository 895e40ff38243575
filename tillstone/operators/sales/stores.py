"""Store-level rankings, revenue distribution and year-over-year growth."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.functions.dates import in_years
from tillstone.functions.money import growth_pct, mean, percent, total
from tillstone.operators.members.value import members_per_store
from tillstone.operators.ordering import descending, top_rows, with_rank
from tillstone.operators.sales.rollup import roll_up_sales
from tillstone.sources.scratch import materialize


def _store_totals(sales: DataFrame) -> DataFrame:
    return roll_up_sales(sales, "store_id").selectExpr(
        "store_id",
        "revenue AS total_revenue",
        "transaction_count AS total_transactions",
        "try_divide(revenue, transaction_count) AS avg_basket",
        "try_divide(units_sold, transaction_count) AS units_per_transaction",
    )


def store_performance(sales: DataFrame) -> DataFrame:
    """Return each store's totals and revenue rank. Ties share a rank, and null revenue ranks last."""
    return with_rank(
        materialize(_store_totals(sales)),
        "revenue_rank",
        descending("total_revenue"),
        "store_id",
    )


def top_bottom_stores(sales: DataFrame, top: int = 10, bottom: int = 5) -> DataFrame:
    """Rank the top stores from highest revenue and the bottom stores from lowest. Ties go to the lower store ID."""
    totals = _store_totals(sales).filter("total_revenue IS NOT NULL")
    top_stores = top_rows(
        totals, [F.desc("total_revenue"), "store_id"], top
    ).selectExpr("'top' AS side", "*")
    bottom_stores = top_rows(totals, ["total_revenue", "store_id"], bottom).selectExpr(
        "'bottom' AS side", "*"
    )
    return top_stores.unionByName(bottom_stores)


def store_variance(sales: DataFrame) -> DataFrame:
    """Return one row of summary statistics for per-store revenue, using the sample standard deviation."""
    return roll_up_sales(sales, "store_id").agg(
        mean("revenue").alias("avg_store_revenue"),
        F.stddev_samp("revenue").alias("stddev_revenue"),
        F.min("revenue").alias("min_revenue"),
        F.max("revenue").alias("max_revenue"),
        percent(F.max("revenue") - F.min("revenue"), mean("revenue")).alias(
            "revenue_spread_pct"
        ),
    )


def same_store_growth(sales: DataFrame, year: int) -> DataFrame:
    """Compute growth per store and category over months with positive revenue in both ``year`` and the prior year.

    Other months are excluded so that openings, closures and data gaps do not appear as growth or decline.
    """
    prior_col = f"revenue_{year - 1}"
    current_col = f"revenue_{year}"
    monthly_revenue = (
        sales.filter(in_years("month", year - 1, year))
        .filter("category IS NOT NULL")
        .groupBy("store_id", "category", F.month("month"))
        .agg(
            total("revenue", in_years("month", year - 1)).alias(prior_col),
            total("revenue", in_years("month", year)).alias(current_col),
        )
    )
    return (
        monthly_revenue.filter(f"{prior_col} > 0 AND {current_col} > 0")
        .groupBy("store_id", "category")
        .agg(
            F.expr("int(count(*)) AS comparable_months"),
            total(prior_col).alias(prior_col),
            total(current_col).alias(current_col),
        )
        .withColumn("growth_pct", growth_pct(prior_col, current_col))
    )


def store_scorecard(
    stores: DataFrame, sales: DataFrame, members: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per known store: revenue, revenue per square foot, regional rank, members and value at risk."""
    sales_metrics = sales.groupBy("store_id").agg(
        total("revenue").alias("total_revenue"),
        F.count_distinct("month").alias("trading_months"),
    )
    member_metrics = members_per_store(members, as_of)
    member_metric_cols = member_metrics.columns[1:]
    scorecards = (
        stores.select("store_id", "region", "square_footage")
        .join(sales_metrics, "store_id", "left")
        .join(member_metrics, "store_id", "left")
        .fillna(0, ["total_revenue", "trading_months", *member_metric_cols])
    )
    ranked = with_rank(
        materialize(scorecards),
        "region_rank",
        descending("total_revenue"),
        "store_id",
        by=["region"],
    )
    return ranked.selectExpr(
        "store_id",
        "region",
        "total_revenue",
        "trading_months",
        "try_divide(try_divide(total_revenue, trading_months), square_footage) AS monthly_revenue_per_sqft",
        "region_rank",
        *member_metric_cols,
    )
