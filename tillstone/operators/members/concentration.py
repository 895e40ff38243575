"""Revenue concentration: the share of total spend that comes from the top members."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstone.functions.bands import Bands
from tillstone.functions.money import cents, percent
from tillstone.functions.percentiles import percentile_map
from tillstone.operators.frames import attach_scalar_columns
from tillstone.operators.ordering import position, running_sum, with_window_measures
from tillstone.operators.top_totals import percent_of_rows, top_n_totals

# Segments by spend rank as a percentage of all members. They are contiguous and do not overlap.
SEGMENTS = Bands(
    (1, 5, 10, 20), ("Top 1%", "Top 5%", "Top 10%", "Top 20%", "Bottom 80%")
)

# Member percentages at which the Pareto curve is annotated.
KEY_POINTS = (5, 10, 20)

SPEND_PERCENTILES = (50, 80, 90, 95, 99)


def revenue_concentration(members: DataFrame) -> DataFrame:
    """Return member count, spend and share of spend per non-empty segment. Members with null spend rank last."""
    cumulative = top_n_totals(
        members, "lifetime_spend", (*SEGMENTS.limits, 100), percent_of_rows
    )
    cutoff_window = Window.orderBy("mark")
    previous_rank = F.lag("place", default=0).over(cutoff_window)
    segment_cents = F.col("top_cents") - F.lag("top_cents", default=0).over(
        cutoff_window
    )
    segments = cumulative.withColumns(
        {
            "customers": F.col("place") - previous_rank,
            "cents": F.when(previous_rank < F.col("valued_rows"), segment_cents),
        }
    )
    return segments.filter("customers > 0").select(
        SEGMENTS.label(SEGMENTS.number("mark")).alias("segment"),
        "customers",
        (F.col("cents") / 100).alias("segment_spend"),
        percent("cents", "all_cents").alias("pct_of_total"),
    )


def _rank_at_percentile(members_pct: Column, members: Column) -> Column:
    """Return the first rank beyond the top ``members_pct`` percent, capped at the member count."""
    return F.least(percent_of_rows(members_pct, members) + 1, members)


def pareto_curve(members: DataFrame) -> DataFrame:
    """Rank members with non-null spend in descending order and compute cumulative spend at each rank."""
    member_spend = members.filter("lifetime_spend IS NOT NULL").select(
        "customer_id", cents("lifetime_spend").alias("cents")
    )
    ranked = with_window_measures(
        member_spend,
        [F.expr("0 - cents"), "customer_id"],
        spend_rank=position(),
        cents_so_far=running_sum("cents"),
    )
    curve = attach_scalar_columns(
        ranked,
        member_spend.agg(
            F.count("*").alias("members"), F.sum("cents").alias("all_cents")
        ),
    )
    return curve.select(
        "customer_id",
        "spend_rank",
        percent("spend_rank", "members").alias("customers_pct"),
        (F.col("cents_so_far") / 100).alias("cumulative_spend"),
        percent("cents_so_far", "all_cents").alias("cumulative_pct"),
        F.col("spend_rank")
        .isin([_rank_at_percentile(F.lit(pct), F.col("members")) for pct in KEY_POINTS])
        .alias("is_key_point"),
    )


def pareto_points(members: DataFrame) -> DataFrame:
    """Compute the exact Pareto curve at each whole percentage of members, far more cheaply than a full ranking."""
    cumulative = top_n_totals(
        members.filter("lifetime_spend IS NOT NULL"),
        "lifetime_spend",
        range(1, 101),
        _rank_at_percentile,
    )
    return cumulative.select(
        F.col("mark").alias("customers_pct"),
        F.col("place").alias("spend_rank"),
        (F.col("top_cents") / 100).alias("cumulative_spend"),
        percent("top_cents", "all_cents").alias("cumulative_pct"),
        F.col("mark").isin(*KEY_POINTS).alias("is_key_point"),
    )


def approx_spend_thresholds(members: DataFrame) -> DataFrame:
    """Return approximate lifetime spend percentiles for all members (scope 'all') and per tier (scope 'tier')."""
    percentiles = (
        members.filter("lifetime_spend IS NOT NULL")
        .rollup("membership_tier")
        .agg(
            F.expr("IF(grouping(membership_tier) = 1, 'all', 'tier') AS scope"),
            F.count("*").alias("members"),
            percentile_map("lifetime_spend", SPEND_PERCENTILES).alias("spends"),
        )
    )
    exploded = percentiles.select("*", F.explode("spends").alias("percentile", "spend"))
    return exploded.select("scope", "membership_tier", "percentile", "members", "spend")
