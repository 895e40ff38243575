"""Check that approximate aggregates and weighted sampling stay within their error bounds."""

import math
from collections import Counter, defaultdict

from tests.support import assert_same_rows, make_dataframe, read_rows, run_sql
from tillstone.operators.agents.queries import approx_latency_percentiles
from tillstone.operators.members import clubs, queries
from tillstone.operators.receipts.queries import approx_active_members
from tillstone.sources.tables import MEMBERS, STORES


def assert_percentiles(
    estimates: list, groups: dict[tuple, list], percentiles: list[int]
) -> None:
    by_group = defaultdict(dict)
    for *group, percentile, size, value in estimates:
        values = groups[tuple(group)]
        assert size == len(values)
        assert (
            sum(other < value for other in values)
            <= size * (percentile + 0.5) / 100 + 1
        )
        assert (
            sum(other <= value for other in values)
            >= size * (percentile - 0.5) / 100 - 1
        )
        assert value in values
        by_group[tuple(group)][percentile] = value
    assert by_group.keys() == groups.keys()
    for group_estimates in by_group.values():
        assert [group_estimates[percentile] for percentile in percentiles] == sorted(
            group_estimates.values()
        )


def test_spend_thresholds(spark, folder):
    groups = defaultdict(list)
    for member in read_rows(MEMBERS, folder):
        if member["lifetime_spend"] is not None:
            groups["all", None].append(member["lifetime_spend"])
            groups["tier", member["membership_tier"]].append(member["lifetime_spend"])
    assert_percentiles(
        queries.approx_spend_thresholds(spark, folder).collect(),
        groups,
        [50, 80, 90, 95, 99],
    )


def test_latency_percentiles(spark, folder):
    durations_sql = """
        SELECT model, list(duration_ms)
        FROM (FROM agent_messages WHERE message_type = 'ResultMessage'
              QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY seq DESC) = 1)
        JOIN agent_requests USING (request_id) WHERE duration_ms IS NOT NULL GROUP BY model
    """
    groups = {
        (model,): values for model, values in run_sql(durations_sql, folder).fetchall()
    }
    assert_percentiles(
        approx_latency_percentiles(spark, folder).collect(), groups, [50, 90, 95, 99]
    )


def test_active_members(spark, folder):
    counts_sql = """
        SELECT store_id, date_trunc('month', sold_at)::DATE, count(DISTINCT customer_id) AS cards
        FROM receipt_lines GROUP BY CUBE (1, 2) HAVING cards > 0
    """
    exact = {
        (store, month): count
        for store, month, count in run_sql(counts_sql, folder).fetchall()
    }
    estimated = {
        (store, month): count
        for store, month, count in approx_active_members(spark, folder).collect()
    }
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[group] - count) <= max(3, 0.05 * count)
        for group, count in exact.items()
    )


def test_home_club_distribution_matches_region_weights(spark, folder):
    members = read_rows(MEMBERS, folder)
    stores = read_rows(STORES, folder)
    assigned = dict(queries.assign_home_clubs(spark, folder).collect())
    assert assigned.keys() == {member["customer_id"] for member in members}

    member_counts = Counter(assigned.values())
    weights = {
        store["store_id"]: clubs.REGION_WEIGHTS.get(store["region"], 0)
        for store in stores
    }
    assert all(weights[store] > 0 for store in member_counts)
    regions = [
        [store["store_id"] for store in stores if store["region"] == region]
        for region in clubs.REGION_WEIGHTS
    ]
    for group in filter(None, [*regions, *([store] for store in weights)]):
        expected = len(members) * sum(map(weights.get, group)) / sum(weights.values())
        assert abs(
            sum(member_counts[store] for store in group) - expected
        ) <= 3 + 4 * math.sqrt(expected)


def test_home_club_depends_only_on_member_seed_and_stores(spark, sample_folder):
    members = MEMBERS.read(spark, sample_folder)
    stores = STORES.read(spark, sample_folder)
    all_assignments = set(clubs.assign_home_clubs(members, stores).collect())
    subset = members.filter("total_visits % 2 = 0").repartition(3)
    assert (
        set(
            clubs.assign_home_clubs(
                subset, stores.orderBy("city").repartition(2)
            ).collect()
        )
        < all_assignments
    )
    assert (
        set(clubs.assign_home_clubs(members, stores, seed=7).collect())
        != all_assignments
    )


def test_home_club_is_null_without_weighted_stores(spark):
    assigned = clubs.assign_home_clubs(
        make_dataframe(spark, MEMBERS, [["M-1"]]),
        make_dataframe(spark, STORES, [(1, "Club 1")]),
    )
    assert_same_rows(assigned, [("M-1", None)])
