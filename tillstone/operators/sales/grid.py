"""Densify the sales table for tools that expect a value for every store, month and category."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.functions.money import sum_or_zero
from tillstone.operators.frames import union_all
from tillstone.sources.scratch import materialize

CATEGORIES_PER_CHUNK = 10_000


def dense_sales_grid(
    sales: DataFrame,
    stores: DataFrame,
    categories_per_chunk: int = CATEGORIES_PER_CHUNK,
) -> DataFrame:
    """Return one row per store, category and month in the sales date range, filling gaps with zeros.

    Each store is exploded into placeholder rows within its partition, and a single aggregation merges
    them with the sales. Rows with a null category are ignored.
    """
    sales = sales.filter("category IS NOT NULL")
    categories = materialize(
        sales.groupBy("category").agg(
            F.min("month").alias("first"), F.max("month").alias("last")
        )
    )
    num_categories, first_month, last_month = categories.agg(
        F.count("*"), F.min("first"), F.max("last")
    ).first()

    store_ids = stores.select("store_id").union(sales.select("store_id")).distinct()
    # The set of IDs is small but about to be exploded, so it must not be coalesced into a few partitions.
    repartitioned_ids = store_ids.repartition(
        int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    months = F.sequence(
        F.lit(first_month).cast("date"),
        F.lit(last_month).cast("date"),
        F.expr("INTERVAL 1 MONTH"),
    )
    store_categories = _cross_join_categories(
        repartitioned_ids, categories, ceil(num_categories / categories_per_chunk)
    )
    return (
        union_all(
            [
                sales.withColumn("is_source", F.lit(True)),
                store_categories.withColumn("month", F.explode(months)),
            ]
        )
        .groupBy("store_id", "month", "category")
        .agg(
            sum_or_zero("revenue").alias("revenue"),
            F.zeroifnull(F.sum("transaction_count")).alias("transaction_count"),
            F.zeroifnull(F.sum("units_sold")).alias("units_sold"),
            F.count("is_source").alias("source_rows"),
        )
    )


def _cross_join_categories(
    store_ids: DataFrame, categories: DataFrame, num_chunks: int
) -> DataFrame:
    """Cross join stores and categories, sending one array to all tasks if it is small, otherwise joining by chunk."""
    category_names = F.collect_list("category").alias("names")
    if num_chunks <= 1:
        with_categories = store_ids.withColumn(
            "names", categories.agg(category_names).scalar()
        )
    else:
        chunks = categories.groupBy(
            F.pmod(F.hash("category"), F.lit(num_chunks)).alias("list")
        ).agg(category_names)
        with_categories = store_ids.withColumn(
            "list", F.expr(f"explode(sequence(0, {num_chunks - 1}))")
        ).join(chunks, "list")
    return with_categories.select("store_id", F.explode("names").alias("category"))
