"""Incrementally update the member table from receipt lines, applying each line exactly once.

The member table's load count is committed atomically with its data. A load that fails before that
commit is therefore retried with the same load ID.
"""

from pyspark.sql import DataFrame

from tillstone.operators.receipts.lines import HAS_CARD, with_sale_dates
from tillstone.operators.receipts.marts import (
    card_totals,
    category_spend_aggregates,
    apply_new_purchases,
)
from tillstone.plans.ledger import LineLedger
from tillstone.sources.catalog import Schema
from tillstone.sources.tables import MEMBERS

LEDGER = LineLedger("member_refresh", group=["customer_id"])
RECEIPT_LOADS_TABLE = "receipt_loads"


def refresh_members(schema: Schema, lines: DataFrame) -> DataFrame:
    """Apply unprocessed receipt lines to the member table's metrics and return the table.

    The result includes ``new_visits``, accumulated over all refreshes so far. ``lines`` may overlap
    earlier loads, and a receipt split across loads counts as one visit. A full reload of the table
    resets the ledger, so after one, pass only lines that the reloaded metrics do not already include.
    """
    properties = schema.properties(MEMBERS.name)
    load_id = properties.get(RECEIPT_LOADS_TABLE, 0)
    member_lines = (
        with_sale_dates(lines)
        .filter(HAS_CARD)
        .select(*LEDGER.key, "customer_id", "sold_on", "category", "amount")
    )
    new_lines = LEDGER.admit(schema, member_lines, load_id).fresh
    refreshed = apply_new_purchases(
        schema.read(MEMBERS.name), card_totals(new_lines, *category_spend_aggregates())
    )
    schema.replace(
        MEMBERS.name,
        refreshed,
        properties={**properties, RECEIPT_LOADS_TABLE: load_id + 1},
    )

    visit_counts = (
        LEDGER.read(schema, new_lines.schema, load_id + 1)
        .filter("opens_receipt")
        .groupBy("customer_id")
        .count()
    )
    members = schema.read(MEMBERS.name).join(visit_counts, "customer_id", "left")
    return members.selectExpr(*refreshed.columns, "zeroifnull(count) AS new_visits")
