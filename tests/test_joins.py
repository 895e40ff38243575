import pytest

from tests.support import assert_same_rows
from tillstone.operators.joins import (
    null_safe_join,
    prefilter_by_key_ranges,
    prefilter_by_bloom,
    salted_join,
)


@pytest.mark.usefixtures("tiny_groups_are_hot")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(400).selectExpr(
        "id", "CASE id % 4 WHEN 0 THEN 2 WHEN 1 THEN 3 WHEN 2 THEN id END AS key"
    )
    lookup_df = spark.range(0, 100, 2).selectExpr("id AS key", "-id AS partner")
    assert_same_rows(
        salted_join(skewed_df, lookup_df, "key", ["id"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    retained_ids = {
        row.id
        for row in prefilter_by_bloom(
            spark.range(50_000), spark.range(0, 50_000, 10), "id"
        ).collect()
    }
    assert retained_ids >= set(range(0, 50_000, 10))
    assert len(retained_ids) < 5_050


def test_null_safe_join_matches_null_keys(spark):
    left = spark.sql("VALUES (NULL, 1), (NULL, 2), ('', 3) AS t(key, value)")
    right = spark.sql("VALUES (NULL, 7), ('b', 8) AS t(key, partner)")
    assert_same_rows(
        null_safe_join(left, right, ["key"], "left"),
        [(None, 1, 7), (None, 2, 7), ("", 3, None)],
    )


def test_key_range_prefilter_retains_all_matching_keys(spark):
    key_values = [
        -(2**63),
        2**63 - 1,
        *range(-5, 5),
        *(base**9 for base in range(5, 100)),
    ]
    keys = spark.createDataFrame([(value,) for value in key_values], "id long")
    assert_same_rows(
        prefilter_by_key_ranges(keys.union(spark.range(10, 1_000)), keys, "id"), keys
    )
