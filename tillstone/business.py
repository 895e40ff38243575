"""Business constants, thresholds and reporting periods for the retail chain."""

import re
from dataclasses import dataclass
from datetime import date, timedelta

# The twelve standard merchandise categories, in the order of the member table's spend columns.
CATEGORIES = (
    "Grocery",
    "Fresh Produce",
    "Meat & Seafood",
    "Bakery",
    "Frozen Foods",
    "Beverages",
    "Household",
    "Electronics",
    "Health & Beauty",
    "Home & Garden",
    "Apparel",
    "Gas Station",
)

# Membership tiers, with the premium tier first.
TIERS = ("Inner Circle", "Club", "Business")
PREMIUM_TIER = TIERS[0]

# Days since the last visit: active up to 30, lapsing above 60, at risk above 90, churned above 180.
ACTIVE_DAYS = 30
LAPSING_DAYS = 60
AT_RISK_DAYS = 90
CHURNED_DAYS = 180

# Lifetime spend above which a member counts as high value.
HIGH_VALUE_SPEND = 30_000


def spend_column(category: str) -> str:
    """Return the member table's spend column for a category, e.g. ``spend_meat_seafood`` for 'Meat & Seafood'."""
    return "spend_" + re.sub(" & | ", "_", category.lower())


SPEND_COLUMNS = tuple(spend_column(category) for category in CATEGORIES)


@dataclass(frozen=True)
class Chart:
    """An executive report chart. ``keyword`` is the part of the title used to match model commentary to it."""

    name: str
    title: str
    keyword: str

    @property
    def file(self) -> str:
        return f"{self.name}.png"


# The report's seven charts, in order.
REPORT_CHARTS = (
    Chart("01_monthly_revenue", "Monthly Revenue Trend", "Monthly Revenue Trend"),
    Chart("02_category_revenue", "Revenue by Category", "Revenue by Category"),
    Chart("03_membership_tiers", "Membership Tier Analysis", "Membership Tier"),
    Chart("04_customer_activity", "Customer Engagement Status", "Customer Engagement"),
    Chart("05_store_performance", "Store Performance", "Store Performance"),
    Chart("06_revenue_concentration", "Revenue Concentration", "Revenue Concentration"),
    Chart("07_seasonality", "Seasonality Index", "Seasonality"),
)

# Title of the last section of the model's commentary, which has one line per chart.
CHART_SECTION = "Chart Commentary"


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month ``month_offset`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class ReportPeriod:
    """Date parameters for a report. No metric depends on the system clock, so reports are reproducible.

    ``as_of`` is the reporting date; ``year`` is compared with the prior year; growth compares
    the periods before and after ``split_date``; ``review_date`` ends the follow-up period in
    which receipt lines track member activity after the report.
    """

    as_of: date
    year: int
    split_date: date
    review_date: date

    @classmethod
    def ending(cls, as_of: date) -> "ReportPeriod":
        """Build the default period: the last full year, the last nine months, and a review six months later."""
        return cls(
            as_of=as_of,
            year=(as_of + timedelta(days=1)).year - 1,
            split_date=month_start(as_of, -8),
            review_date=month_start(as_of, 7) - timedelta(days=1),
        )


DEFAULT_PERIOD = ReportPeriod.ending(date(2026, 1, 31))
