"""Deduplicate receipt lines and flag rows for counting receipts, in a single shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstone.functions.dates import truncate_to_month
from tillstone.operators.sampling import detect_hot_values

HAS_CARD = "customer_id IS NOT NULL"

ReceiptFlagGroups = Mapping[str, Sequence[str]]


def with_sale_dates(lines: DataFrame) -> DataFrame:
    """Add the sale date as ``sold_on`` and the first day of its month as ``month``."""
    return lines.withColumns(
        {"sold_on": F.expr("date(sold_at)"), "month": truncate_to_month("sold_at")}
    )


def deduplicate_lines(
    lines: DataFrame,
    group_cols: Sequence[str],
    detail_cols: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Run ``deduplicate_and_flag_lines`` with ``opens_receipt`` flagging one row per receipt and ``group_cols``."""
    return deduplicate_and_flag_lines(
        lines, {"opens_receipt": group_cols}, detail_cols, like
    )


def deduplicate_and_flag_lines(
    lines: DataFrame,
    flag_groups: ReceiptFlagGroups,
    detail_cols: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate lines, keeping key, group and detail columns. Each flag is true on one row per receipt and group.

    Sorting within each receipt finds both its duplicates and its first line, whereas deduplicating and then
    counting distinct receipts would shuffle the feed twice. Hot receipts, with too many lines or duplicates
    for one task, are aggregated instead; their flags are set on separate rows with null ``detail_cols``.
    ``like`` is a cheaper DataFrame to sample when detecting hot receipts.
    """
    projected = lines.selectExpr(
        "receipt_id",
        "line_no",
        *(name for group_cols in flag_groups.values() for name in group_cols),
        *detail_cols,
    )
    hot_receipts = detect_hot_values(
        lines if like is None else like, F.col("receipt_id")
    )
    if not hot_receipts:
        return _deduplicate_by_sorting(projected, flag_groups)
    is_hot = F.col("receipt_id").isin(*hot_receipts)
    aggregated = _deduplicate_by_aggregation(
        projected.filter(is_hot), projected.columns, flag_groups
    )
    return _deduplicate_by_sorting(projected.filter(~is_hot), flag_groups).unionByName(
        aggregated
    )


def deduplicate_new_lines(
    lines: DataFrame, seen_lines: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return deduplicated lines not in ``seen_lines``, without setting ``opens_receipt`` again for seen receipts.

    Uses one partial aggregation instead of a join, so hot receipts or lines do not cause skew.
    """
    combined = lines.withColumn("seen", F.lit(False)).unionByName(
        seen_lines.withColumn("seen", F.lit(True))
    )
    flagged = _deduplicate_by_aggregation(
        combined,
        lines.columns,
        {"opens_receipt": group_cols},
        F.max("seen").alias("seen"),
    )
    return flagged.filter("NOT seen").drop("seen")


def _deduplicate_by_sorting(
    lines: DataFrame, flag_groups: ReceiptFlagGroups
) -> DataFrame:
    lines = lines.repartition("receipt_id")
    for flag, group_cols in flag_groups.items():
        prev_line_no = F.lag("line_no").over(
            Window.partitionBy("receipt_id", *group_cols).orderBy("line_no")
        )
        deduplicated = lines.withColumn("line_before", prev_line_no).filter(
            "NOT (line_before <=> line_no)"
        )
        lines = deduplicated.selectExpr(
            *lines.columns, f"line_before IS NULL AS {flag}"
        )
    return lines


def _deduplicate_by_aggregation(
    lines: DataFrame,
    columns: Sequence[str],
    flag_groups: ReceiptFlagGroups,
    *extra_aggs: Column,
) -> DataFrame:
    lines_and_receipts = lines.groupingSets(
        [
            columns,
            *(["receipt_id", *group_cols] for group_cols in flag_groups.values()),
        ],
        *columns,
    )
    flags = (
        F.expr(f"grouping(line_no) > grouping({group_cols[0]}) AS {flag}")
        for flag, group_cols in flag_groups.items()
    )
    return lines_and_receipts.agg(*flags, *extra_aggs)
