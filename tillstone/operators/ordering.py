"""Skew-resistant window functions: row numbers, running sums, lag/lead and ranks.

A window function sorts each group in a single task, which fails for a global ranking of members or a
hot key such as one conversation holding a third of a log. This module samples the sort keys to detect
hot groups and range-partitions them into slices, using the sampled keys as boundaries. The window runs
per slice and is then corrected with aggregates from the group's other slices. Results are exact for
any choice of boundaries, and without hot groups the plan is a plain window.

The input is read up to three times and shuffled once, so materialize it if it is costly to compute.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillstone.operators.sampling import find_hot_values_in_sample, sample_keys
from tillstone.sources.scratch import materialize

_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# The per-slice corrections have few rows but may contain arbitrarily long strings, so cap the broadcast size.
MAX_BROADCAST_BYTES = 2**26

Order = Sequence[Column | str]


def descending(column: str) -> list[Column]:
    """Return ascending sort keys that put a numeric column in descending order, nulls last."""
    return [F.isnull(column), F.lit(0) - F.col(column)]


class RangeSlices:
    """Range boundaries that split hot groups into slices, computed once so that task retries are deterministic.

    ``id_column`` identifies rows for sampling; by default the group and sort keys are used. The sample
    size bounds the number of rows collected or broadcast.
    """

    def __init__(
        self,
        rows: DataFrame,
        by: Sequence[str],
        order: Order,
        id_column: str | None = None,
    ):
        self._group = F.struct(*by) if by else F.lit(0)
        self._key = F.struct(
            self._group.alias("group"), F.struct(*order).alias("place")
        )

        sample = sample_keys(
            rows, self._key, F.col(id_column) if id_column else self._key
        )
        sampled_rows = sample.select(
            F.xxhash64("key.group"), F.to_json("key", _LOSSLESS_JSON_OPTIONS)
        ).collect()
        self._hot_groups = find_hot_values_in_sample(
            group_hash for group_hash, _ in sampled_rows
        )
        self._cuts = [
            key for group_hash, key in sampled_rows if group_hash in self._hot_groups
        ]

        # Boundaries parsed from JSON have all fields nullable. Cast the key to match, avoiding a cast per comparison.
        self._cuts_type = ArrayType(sample.schema["key"].dataType.toNullable())
        self._key = self._key.cast(self._cuts_type.elementType)

    @property
    def needed(self) -> bool:
        """Whether any group is large enough to be split."""
        return bool(self._cuts)

    @property
    def in_cut_group(self) -> Column:
        """Whether the row belongs to a hot group that is split into slices."""
        return F.xxhash64(self._group).isin(sorted(self._hot_groups))

    @property
    def on_cut(self) -> Column:
        """Whether the row's key equals its slice's upper boundary. Requires the ``_slice`` column."""
        return F.get(self._literal(self._cuts), F.col("_slice")).eqNullSafe(self._key)

    def number(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of boundaries that sort before the row, using binary search."""
        rows = rows.withColumns({"_key": self._key, "_slice": F.lit(0)})
        for bit in reversed(range(len(self._cuts).bit_length())):
            midpoints = self._literal(self._cuts[2**bit - 1 :: 2 ** (bit + 1)])
            above_midpoint = F.when(
                F.get(midpoints, F.col("_slice")) < F.col("_key"), 1
            ).otherwise(0)
            rows = rows.withColumn("_slice", F.col("_slice") * 2 + above_midpoint)
        return rows.drop("_key")

    def summarize(self, rows: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate each slice of the hot groups, producing at most two rows per boundary."""
        sliced = self.number(rows.filter(self.in_cut_group)).withColumns(
            {"_group": self._group, "_key": self._key}
        )
        return sliced.groupBy("_group", "_slice").agg(*aggregates)

    def attach(
        self, sliced: DataFrame, summaries: DataFrame, carried: Column
    ) -> DataFrame:
        """Join each row to the ``_carried`` correction for its group and slice; null if the group is not split."""
        corrections = materialize(
            summaries.select("_group", "_slice", carried.alias("_carried"))
        )
        if (
            corrections.selectExpr("sum(octet_length(string(struct(*))))").first()[0]
            or 0
        ) <= MAX_BROADCAST_BYTES:
            corrections = F.broadcast(corrections)
        return sliced.withColumn("_group", self._group).join(
            corrections, ["_group", "_slice"], "left"
        )

    def _literal(self, boundaries: Sequence[str]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(boundaries)}]"), self._cuts_type, _LOSSLESS_JSON_OPTIONS
        )


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into four steps.

    ``inside`` evaluates it within a slice; ``summary`` computes the slice's partial aggregate; ``carried``
    merges those aggregates into a per-slice correction; ``combine`` applies it to the within-slice result.
    """

    inside: Callable[[WindowSpec], Column]
    summary: Column
    carried: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column | str, window: WindowSpec) -> Column:
    """Sum ``value`` over the window's preceding rows, returning 0 for the first row."""
    return F.zeroifnull(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def _add(inside: Column, carried: Column) -> Column:
    return inside + F.zeroifnull(carried)


def position() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group."""
    return WindowMeasure(
        lambda window: F.row_number().over(window).cast("bigint"),
        F.count("*"),
        sum_before,
        _add,
    )


def running_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the group's cumulative sum of ``value`` through the current row, treating nulls as 0."""

    def sum_within_slice(window: WindowSpec) -> Column:
        return F.zeroifnull(
            F.sum(value).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
        )

    return WindowMeasure(sum_within_slice, F.sum(value), sum_before, _add)


def group_aggregate(
    aggregate: Callable[[Column | str], Column], value: Column | str
) -> WindowMeasure:
    """Return a measure over the whole group. ``aggregate`` must merge its own partial results, as sum, min and max do."""

    def aggregate_partition(column: Column | str, window: WindowSpec) -> Column:
        return aggregate(column).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    return WindowMeasure(
        lambda window: aggregate_partition(value, window),
        aggregate(value),
        aggregate_partition,
        lambda inside, carried: F.coalesce(carried, inside),
    )


def group_size() -> WindowMeasure:
    """Return a measure for the group's row count."""
    return group_aggregate(F.sum, F.lit(1))


def previous_row(*columns: str) -> WindowMeasure:
    """Return a lag measure: a struct of ``columns`` from the previous row, or null on the group's first row."""
    return _offset_measure(F.struct(*columns), F.lag, F.max_by)


def next_row(*columns: str) -> WindowMeasure:
    """Return a lead measure: a struct of ``columns`` from the next row, or null on the group's last row."""
    return _offset_measure(F.struct(*columns), F.lead, F.min_by)


def last_non_null(column: str) -> WindowMeasure:
    """Return a forward-fill measure: the last non-null value of ``column`` up to and including the current row."""

    def forward_fill(value: Column | str, window: WindowSpec, frame_end: int) -> Column:
        return F.last(value, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return WindowMeasure(
        lambda window: forward_fill(column, window, Window.currentRow),
        F.max_by(column, F.when(F.col(column).isNotNull(), F.col("_key"))),
        lambda summary, window: forward_fill(summary, window, -1),
        F.coalesce,
    )


def _offset_measure(
    values: Column,
    offset_fn: Callable[..., Column],
    boundary_agg: Callable[..., Column],
) -> WindowMeasure:
    return WindowMeasure(
        lambda window: offset_fn(values).over(window),
        boundary_agg(values, "_key"),
        lambda summary, window: offset_fn(summary).over(window),
        F.coalesce,
    )


def with_window_measures(
    rows: DataFrame,
    order: Order,
    by: Sequence[str] = (),
    like: DataFrame | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by ``by`` and sorted by ascending ``order``.

    ``order`` must be unique within each group. ``like`` is an optional, cheaper DataFrame to sample
    that has a similar key distribution, such as the table before deduplication.
    """
    slices = RangeSlices(rows if like is None else like, by, order)

    def apply_measures(df: DataFrame, *partition_columns: str) -> DataFrame:
        window = Window.partitionBy(*partition_columns).orderBy(*order)
        return df.withColumns(
            {name: measure.inside(window) for name, measure in measures.items()}
        )

    if not slices.needed:
        return apply_measures(rows, *by)

    across_slices = Window.partitionBy("_group").orderBy("_slice")
    summaries = slices.summarize(
        rows, *(measure.summary.alias(name) for name, measure in measures.items())
    )
    corrections = [
        measure.carried(F.col(name), across_slices).alias(name)
        for name, measure in measures.items()
    ]
    joined = slices.attach(
        apply_measures(slices.number(rows), *by, "_slice"),
        summaries,
        F.struct(*corrections),
    )
    return joined.select(
        *rows.columns,
        *(
            measure.combine(F.col(name), F.col(f"_carried.{name}")).alias(name)
            for name, measure in measures.items()
        ),
    )


def with_rank(
    rows: DataFrame, name: str, order: Order, id_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the row's rank as ``name``: 1 plus the number of rows in its group that sort strictly before it.

    Rows that tie with a slice boundary share a rank, so they need not be in the same partition. They are
    salted with the unique ``id_column``, which spreads even a very large tie across many tasks.
    """
    slices = RangeSlices(rows, by, order, id_column)
    if not slices.needed:
        return rows.withColumn(
            name, F.rank().over(Window.partitionBy(*by).orderBy(*order))
        )

    sliced = slices.number(rows).withColumn(
        "_lane", F.when(slices.on_cut, F.xxhash64(id_column))
    )
    ranked = sliced.withColumn(
        name, F.rank().over(Window.partitionBy(*by, "_slice", "_lane").orderBy(*order))
    )
    summaries = slices.summarize(
        rows, F.count("*").alias("rows"), F.count_if(~slices.on_cut).alias("below_cut")
    )
    preceding_count = sum_before("rows", Window.partitionBy("_group").orderBy("_slice"))
    joined = slices.attach(
        ranked, summaries, F.struct(preceding_count.alias("earlier"), "below_cut")
    )
    rank_offset = F.expr("_carried.earlier + IF(_lane IS NULL, 0, _carried.below_cut)")
    return joined.select(
        *rows.columns, _add(F.col(name), rank_offset).cast("int").alias(name)
    )


def concat_in_order(
    rows: DataFrame,
    text_column: str,
    separator: str,
    order: Order,
    by: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group, with ``text_column`` concatenated in ascending ``order`` and the row count as ``pieces``.

    Hot groups are sorted and concatenated per slice first, so the final task only merges a few strings.
    """

    def concat_groups(
        df: DataFrame, group_columns: Sequence[str], sort_keys: Order
    ) -> DataFrame:
        sorted_texts = F.sort_array(F.collect_list(F.struct(*sort_keys, text_column)))[
            text_column
        ]
        return df.groupBy(*group_columns).agg(
            F.sum("pieces").alias("pieces"),
            F.concat_ws(separator, sorted_texts).alias(text_column),
        )

    slices = RangeSlices(rows if like is None else like, by, order)
    pieces = rows.withColumn("pieces", F.lit(1))
    if not slices.needed:
        return concat_groups(pieces, by, order)
    return concat_groups(
        concat_groups(slices.number(pieces), [*by, "_slice"], order), by, ["_slice"]
    )


def top_rows(rows: DataFrame, order: Order, count: int) -> DataFrame:
    """Return the first ``count`` rows by ``order``, with a leading ``position``. Each task emits at most ``count`` rows."""
    top_n = rows.orderBy(*order).limit(count)
    return top_n.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "*"
    )


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from each key's latest row by ``order``. Each task shuffles only one row per key."""
    latest = rows.groupBy(*key).agg(
        F.max_by(F.struct(*columns), F.struct(*order)).alias("_latest")
    )
    return latest.select(*key, "_latest.*")
