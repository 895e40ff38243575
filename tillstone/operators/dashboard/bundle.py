"""Combine the dashboard summaries into one nested document for model input, or into one row per section entry."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstone.operators.frames import union_all
from tillstone.operators.ordering import position, with_window_measures


@dataclass(frozen=True)
class Section:
    """A list in the bundle, built by selecting ``fields`` from a ``summary`` table in ascending ``order``.

    The first field is the label and the second is the main value. ``first`` or ``last`` limits the number of entries.
    """

    summary: str
    fields: Mapping[str, str]
    order: tuple[str, ...]
    first: int | None = None
    last: int | None = None

    def entries(self, df: DataFrame) -> Column:
        """Return the entries as a sorted array of structs (a scalar subquery)."""
        return (
            self._listed(df)
            .agg(F.expr("sort_array(collect_list(struct(place, entry))).entry"))
            .scalar()
        )

    def numbered(self, df: DataFrame) -> DataFrame:
        """Return each entry's ``position``, ``label`` and main ``value`` without collecting all rows in one task."""
        entries, (label, value, *_) = self._listed(df), self.fields
        if self.first or self.last:
            entries = entries.withColumn(
                "position", F.row_number().over(Window.orderBy("place"))
            )
        else:
            entries = with_window_measures(entries, ["place"], position=position())
        return entries.selectExpr(
            "int(position)",
            f"string(entry.{label}) AS label",
            f"double(entry.{value}) AS value",
        )

    def _listed(self, df: DataFrame) -> DataFrame:
        fields_expr = ", ".join(
            f"{source} AS {name}" for name, source in self.fields.items()
        )
        entries = df.selectExpr(
            f"struct({', '.join(self.order)}) AS place",
            f"struct({fields_expr}) AS entry",
        )
        if limit := self.first or self.last:
            return entries.orderBy(F.desc("place") if self.last else "place").limit(
                limit
            )
        return entries


def _descending_sort_keys(value_column: str, label_column: str) -> tuple[str, ...]:
    return (
        f"{value_column} IS NULL",
        f"0 - {value_column}",
        f"{label_column} IS NULL",
        label_column,
    )


_STORE_FIELDS = {
    "store_id": "store_id",
    "revenue": "total_revenue",
    "rank": "revenue_rank",
}

SECTIONS = {
    "top_stores": Section(
        "store_performance_summary",
        _STORE_FIELDS,
        ("revenue_rank", "store_id"),
        first=5,
    ),
    "bottom_stores": Section(
        "store_performance_summary", _STORE_FIELDS, ("revenue_rank", "store_id"), last=5
    ),
    "categories": Section(
        "category_performance_summary",
        {
            "category": "category",
            "revenue": "total_revenue",
            "share_pct": "revenue_share_pct",
        },
        _descending_sort_keys("total_revenue", "category"),
    ),
    "customer_tiers": Section(
        "customer_tier_summary",
        {
            "tier": "membership_tier",
            "revenue_pct": "pct_of_revenue",
            "customers": "customer_count",
            "pct_customers": "pct_of_customers",
            "total_spend": "total_spend",
            "avg_ltv": "avg_lifetime_spend",
        },
        _descending_sort_keys("pct_of_revenue", "membership_tier"),
    ),
    "customer_activity": Section(
        "customer_activity_summary",
        {
            "status": "activity_status",
            "customers": "customers",
            "pct": "pct",
            "value_at_risk": "total_value_at_risk",
        },
        ("activity_status",),
        first=4,
    ),
    "high_value_at_risk": Section(
        "high_value_at_risk_customers",
        {
            "customer_id": "customer_id",
            "ltv": "lifetime_spend",
            "name": "concat_ws(' ', first_name, last_name)",
            "tier": "membership_tier",
            "days_inactive": "days_since_visit",
        },
        ("position",),
        first=10,
    ),
    "seasonality": Section(
        "seasonality_index",
        {"month": "month_num", "index": "seasonality_index"},
        ("month_num",),
        first=12,
    ),
}


def analysis_bundle(summaries: Mapping[str, DataFrame]) -> DataFrame:
    """Combine the summary tables into one row, with the executive summary as a struct and each section as an array."""
    exec_summary = summaries["exec_summary"].drop("report_generated_at")
    section_arrays = [
        section.entries(summaries[section.summary]).alias(name)
        for name, section in SECTIONS.items()
    ]
    return exec_summary.select(
        F.struct("*").alias("executive_summary"), *section_arrays
    )


def bundle_entries(summaries: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per bundle entry with its section, position, label and main value."""
    return union_all(
        section.numbered(summaries[section.summary]).select(
            F.lit(name).alias("section"), "*"
        )
        for name, section in SECTIONS.items()
    )
