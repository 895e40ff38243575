"""Check that receipt lines are applied exactly once across split, replayed and interrupted loads."""

import pytest

from tests.support import assert_same_rows
from tillstone.business import SPEND_COLUMNS
from tillstone.operators.receipts.marts import member_category_spend
from tillstone.plans.member_refresh import refresh_members
from tillstone.sources.catalog import Schema
from tillstone.sources.tables import MEMBERS, RECEIPT_LINES


@pytest.mark.usefixtures("tiny_groups_are_hot")
def test_overlapping_and_interrupted_loads_match_single_load(
    spark, schema, awkward_folder, stop_at
):
    lines = RECEIPT_LINES.read(spark, awkward_folder)
    expected = refresh_members(
        Schema.scratch(spark, "test").starting_from(awkward_folder, MEMBERS), lines
    )

    schema.starting_from(awkward_folder, MEMBERS)
    refresh_members(schema, lines.filter("line_no % 3 = 0"))
    with stop_at("_table.json"):
        refresh_members(schema, lines)
    refresh_members(schema, lines.filter("line_no % 2 = 0"))
    assert_same_rows(refresh_members(schema, lines), expected)
    assert_same_rows(refresh_members(schema, lines), expected)


def test_refresh_increments_category_spend_by_receipt_totals(
    spark, schema, awkward_folder
):
    lines = RECEIPT_LINES.read(spark, awkward_folder)
    spend_deltas = {
        row.customer_id: row for row in member_category_spend(lines).collect()
    }
    original_members = {
        row.customer_id: row for row in MEMBERS.read(spark, awkward_folder).collect()
    }
    for member in refresh_members(
        schema.starting_from(awkward_folder, MEMBERS), lines
    ).collect():
        original = original_members[member.customer_id]
        delta = spend_deltas.get(member.customer_id)
        for column in SPEND_COLUMNS:
            assert member[column] == (
                round((original[column] or 0) + delta[column], 2)
                if delta
                else original[column]
            )
