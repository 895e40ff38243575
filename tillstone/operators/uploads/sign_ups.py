"""Assign member IDs to people who signed up without a card."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.functions.csv_fields import split_fields
from tillstone.operators.ordering import position, with_window_measures
from tillstone.operators.uploads.records import (
    ARRIVAL_ORDER,
    IS_NOT_HEADER,
    MEMBER_LAYOUT,
)
from tillstone.sources.scratch import materialize

# A member ID is 'M-' followed by at least seven digits; the sequence starts at 100000.
ID_FORMAT = "M-%07d"
ID_PATTERN = r"\AM-([0-9]{1,18})\z"
FIRST_NUMBER = 100_000


def new_member_ids(uploads: DataFrame, members: DataFrame) -> DataFrame:
    """Assign sequential IDs to uploaded records that lack one, in arrival order, after the highest ID in use."""
    records = materialize(
        uploads.filter(IS_NOT_HEADER)
        .filter(MEMBER_LAYOUT.has_all_fields())
        .select(*ARRIVAL_ORDER, split_fields("csv_line")[0].alias("customer_id"))
    )
    ids_in_use = members.select("customer_id").union(records.select("customer_id"))
    numeric_id = F.nullif(
        F.regexp_extract("customer_id", ID_PATTERN, 1), F.lit("")
    ).cast("bigint")
    max_id = ids_in_use.agg(
        F.coalesce(F.max(numeric_id), F.lit(FIRST_NUMBER - 1))
    ).scalar()

    numbered_sign_ups = with_window_measures(
        records.filter("customer_id IS NULL"), ARRIVAL_ORDER, place=position()
    )
    new_id = F.format_string(ID_FORMAT, max_id + F.col("place"))
    return numbered_sign_ups.select("upload_id", "line_no", new_id.alias("customer_id"))
