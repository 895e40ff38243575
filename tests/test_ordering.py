"""Check that range-sliced ordering matches native window functions and splits skewed groups."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tillstone.operators import ordering
from tillstone.operators.sampling import detect_hot_values
from tillstone.operators.top_totals import top_n_totals

pytestmark = pytest.mark.usefixtures("tiny_groups_are_hot")


@pytest.fixture
def rows(spark):
    """Return skewed data: two hot keys (one null) each hold a third of the rows, and about a third of the scores tie."""
    return spark.range(900).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 'é \"hot\"' ELSE string(id % 200) END AS team",
        "CASE WHEN id % 11 = 0 THEN NULL WHEN id % 7 < 3 THEN 0D ELSE (hash(id) % 50) / 4D END AS score",
    )


@pytest.mark.parametrize("by", [[], ["team"]])
def test_measures_match_native_window(rows, by):
    order_by = [*ordering.descending("score"), "id"]
    actual = ordering.with_window_measures(
        rows,
        order_by,
        by,
        place=ordering.position(),
        so_far=ordering.running_sum("score"),
        size=ordering.group_size(),
        least=ordering.group_aggregate(F.min, "score"),
        before=ordering.previous_row("score"),
        after=ordering.next_row("score"),
    )
    window = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
    expected = rows.select(
        "*",
        F.row_number().over(window),
        F.zeroifnull(F.sum("score").over(window)),
        F.count("*").over(Window.partitionBy(*by)),
        F.min("score").over(Window.partitionBy(*by)),
        F.lag(F.struct("score")).over(window),
        F.lead(F.struct("score")).over(window),
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("by", [[], ["team"]])
def test_ranks_match_native_window(rows, by):
    ranked = ordering.with_rank(rows, "rank", ordering.descending("score"), "id", by)
    assert_same_rows(
        ranked,
        rows.withColumn(
            "rank", F.rank().over(Window.partitionBy(*by).orderBy(F.desc("score")))
        ),
    )


def test_concatenates_strings_in_order(rows):
    actual = ordering.concat_in_order(
        rows.selectExpr("*", "string(id) AS text"), "text", "+", ["id"], ["team"]
    )
    ids_by_team = {}
    for row in rows.collect():
        ids_by_team.setdefault(row.team, []).append(row.id)
    assert_same_rows(
        actual,
        [
            (team, len(ids), "+".join(map(str, sorted(ids))))
            for team, ids in ids_by_team.items()
        ],
    )


def test_skewed_groups_are_split_into_small_slices(rows):
    slices = ordering.RangeSlices(rows, ["team"], ["score", "id"])
    sizes = [
        row["count"]
        for row in slices.number(rows).groupBy("team", "_slice").count().collect()
    ]
    assert max(sizes) < 60


def test_balanced_groups_are_not_sliced(rows):
    assert not ordering.RangeSlices(rows, ["id"], ["score"]).needed


def test_detects_repeated_value_as_hot_key(spark):
    assert list(
        detect_hot_values(spark.range(900), F.expr("IF(id % 3 = 0, -1, id)"))
    ) == [-1]


def test_top_n_totals_match_sums_of_sorted_amounts(rows):
    amounts = sorted(
        (row.score for row in rows.filter("score IS NOT NULL").collect()), reverse=True
    )
    cutoffs = [0, 1, 2, 300, 450, 817, 899, 900, 901]
    totals = top_n_totals(rows, "score", cutoffs, lambda cutoff, count: cutoff).select(
        "mark", "top_cents"
    )
    assert_same_rows(
        totals,
        [
            (cutoff, 100 * sum(amounts[:cutoff]))
            for cutoff in cutoffs
            if 1 <= cutoff <= 900
        ],
    )
