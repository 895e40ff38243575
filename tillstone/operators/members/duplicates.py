"""Detection of likely duplicate memberships from shared contact details."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.functions.money import cents
from tillstone.functions.text import lower_ascii
from tillstone.operators.components import connected_components
from tillstone.operators.joins import salted_join
from tillstone.operators.ordering import (
    group_size,
    with_window_measures,
    group_aggregate,
)
from tillstone.sources.scratch import materialize


def _normalise_contacts(members: DataFrame) -> DataFrame:
    """Return one row per member and non-empty email or phone, normalised and prefixed so the types never collide."""
    email = F.concat(F.lit("@"), lower_ascii(F.trim("email")))
    phone = F.concat(F.lit("#"), F.regexp_replace("phone", "[^0-9]+", ""))
    contacts = members.select(
        "customer_id", "cents", F.explode(F.array(email, phone)).alias("contact")
    )
    return contacts.filter("contact NOT IN ('@', '#')")


def duplicate_member_groups(members: DataFrame) -> DataFrame:
    """Group members linked transitively by email or phone, returning each member's group id, size and spend.

    Shared contacts are the graph's nodes, and a member with two of them is an edge. Even a phone number
    shared by a third of all members is a single node, so member pairs are never generated.
    """
    members = members.withColumn("cents", F.zeroifnull(cents("lifetime_spend")))
    contacts = _normalise_contacts(members)
    shared_contacts = materialize(
        contacts.groupBy("contact").count().filter("count > 1").drop("count")
    )
    edges = materialize(
        salted_join(contacts, shared_contacts, "contact", ["customer_id"], "left_semi")
        .groupBy("customer_id", "cents")
        .agg(F.min("contact").alias("a"), F.max("contact").alias("b"))
    )
    components = connected_components(edges.select("a", "b")).withColumnRenamed(
        "node", "a"
    )
    labelled = salted_join(edges, components, "a", ["customer_id"], "left")
    groups = with_window_measures(
        materialize(
            labelled.selectExpr(
                "customer_id", "cents", "coalesce(component, a) AS component"
            )
        ),
        ["customer_id"],
        by=["component"],
        least_id=group_aggregate(F.min, "customer_id"),
        size=group_size(),
        group_cents=group_aggregate(F.sum, "cents"),
    )
    return members.join(groups.drop("cents"), "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(least_id, customer_id) AS group_id",
        "coalesce(size, 1) AS group_size",
        "coalesce(group_cents, cents) / 100 AS group_spend",
    )
