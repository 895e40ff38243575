import re
from collections import defaultdict

import pytest

from tests.support import assert_same_rows, read_rows
from tillstone.operators.components import connected_components
from tillstone.operators.members.queries import duplicate_member_groups
from tillstone.operators.sampling import HOT_ROWS_SETTING
from tillstone.session import overridden
from tillstone.sources.tables import MEMBERS


def reference_duplicate_groups(members: list[dict]) -> list[tuple]:
    def normalize_contacts(member: dict) -> set:
        email = (member["email"] or "").strip(" ").encode().lower()
        phone = re.sub("[^0-9]", "", member["phone"] or "")
        return {contact for contact in (email, phone) if contact}

    members_by_contact = defaultdict(list)
    for member in members:
        for contact in normalize_contacts(member):
            members_by_contact[contact].append(member)

    rows = {}
    for start in members:
        group, frontier = {}, [] if start["customer_id"] in rows else [start]
        while frontier:
            member = frontier.pop()
            group[member["customer_id"]] = round((member["lifetime_spend"] or 0) * 100)
            frontier += [
                other
                for contact in normalize_contacts(member)
                for other in members_by_contact.pop(contact, [])
            ]
        rows |= {
            customer_id: (
                customer_id,
                min(group),
                len(group),
                sum(group.values()) / 100,
            )
            for customer_id in group
        }
    return list(rows.values())


def test_duplicate_groups_match_reference_graph_traversal(spark, folder):
    assert_same_rows(
        duplicate_member_groups(spark, folder),
        reference_duplicate_groups(read_rows(MEMBERS, folder)),
    )


@pytest.mark.parametrize("hot_rows", [12, 20_000])
def test_connected_components_handles_long_chains_and_hubs(spark, hot_rows):
    """Nodes 0 to 599 form a chain, 600 to 899 a star, and 900 to 999 pairs."""
    edges_df = spark.range(1, 1_000).selectExpr(
        "id AS a",
        "CASE WHEN id < 600 THEN id - 1 WHEN id < 900 THEN 600 ELSE id - id % 2 END AS b",
    )
    components = defaultdict(set)
    with overridden(spark, {HOT_ROWS_SETTING: hot_rows}):
        for node, component in connected_components(edges_df).collect():
            components[component].add(node)
    expected = [
        set(range(600)),
        set(range(600, 900)),
        *({node, node + 1} for node in range(900, 1_000, 2)),
    ]
    assert sorted(components.values(), key=min) == expected
