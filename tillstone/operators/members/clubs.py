"""Regional store weights and weighted assignment of members to home clubs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.operators.frames import attach_scalar_columns
from tillstone.operators.ordering import position, with_window_measures

# Per-store weight by region. Stores in other regions have zero weight.
REGION_WEIGHTS = {
    "Northeast": 0.40,
    "Mid-Atlantic": 0.25,
    "Southeast": 0.25,
    "Midwest": 0.10,
}

DEFAULT_SEED = 42


def store_region_weights(stores: DataFrame) -> DataFrame:
    """Return each store's regional weight, both raw and normalised across all stores."""
    weight_cases = [
        F.when(F.col("region") == region, weight)
        for region, weight in REGION_WEIGHTS.items()
    ]
    weighted = stores.select(
        "store_id",
        "region",
        F.coalesce(*weight_cases, F.lit(0.0)).alias("region_weight"),
    )
    with_total = attach_scalar_columns(
        weighted, weighted.agg(F.sum("region_weight").alias("all_weights"))
    )
    return with_total.select(
        *weighted.columns, F.try_divide("region_weight", "all_weights").alias("weight")
    )


def assign_home_clubs(
    members: DataFrame, stores: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each member a store with probability proportional to its weight, or null if all weights are zero.

    One hash of the customer id selects a region and a second selects a store index uniformly within it.
    This makes the assignment deterministic and allows an equi-join whose keys are no more skewed than the weights.
    """
    eligible = stores.filter(F.col("region").isin(*REGION_WEIGHTS)).select(
        "region", "store_id"
    )
    store_counts = dict(eligible.groupBy("region").count().collect())
    indexed_stores = with_window_measures(
        eligible, ["store_id"], by=["region"], seat=position()
    )

    def hash_customer_id(salt: int) -> Column:
        return F.xxhash64(F.lit(seed), F.lit(salt), "customer_id")

    weights = {
        region: weight * store_counts[region]
        for region, weight in REGION_WEIGHTS.items()
        if region in store_counts
    }
    sample_point = (
        F.shiftrightunsigned(hash_customer_id(1), 11) / 2**53 * sum(weights.values())
    )
    join_key = F.lit(None).cast("struct<region string, seat bigint>")
    cumulative_weight = 0.0
    for region, weight in weights.items():
        store_index = F.pmod(hash_customer_id(2), F.lit(store_counts[region])) + 1
        join_key = F.when(
            sample_point >= cumulative_weight,
            F.struct(F.lit(region).alias("region"), store_index.alias("seat")),
        ).otherwise(join_key)
        cumulative_weight += weight

    keyed_members = members.select("customer_id", join_key.alias("ticket")).select(
        "customer_id", "ticket.*"
    )
    return keyed_members.join(indexed_stores, ["region", "seat"], "left").selectExpr(
        "customer_id", "store_id AS assigned_store_id"
    )
