"""Detect hot keys, which have too many rows for one task, from a bounded sample.

The sample only affects how work is partitioned. Results never depend on it.
"""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_ROWS_SETTING = "spark.tillstone.hotGroupRows"
DEFAULT_HOT_ROWS = 20_000

# With 32 samples per shuffle partition, six hits represent about a fifth of one task's expected rows.
MIN_HOT_KEY_HITS = 6
SAMPLES_PER_SHUFFLE_PARTITION = 32
MAX_SAMPLE_SIZE = 65_535

_SAMPLE_HASH_BITS = 52


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the row count at which a group is worth splitting across tasks."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def sample_keys(df: DataFrame, key: Column, row_id: Column) -> DataFrame:
    """Sample up to ``MAX_SAMPLE_SIZE`` values of ``key`` by hashing ``row_id``, and return them in ascending order.

    One row is kept in each of a fixed number of hash buckets, so downsampling runs in many tasks rather than one.
    """
    spark = df.sparkSession
    num_buckets = min(
        MAX_SAMPLE_SIZE,
        SAMPLES_PER_SHUFFLE_PARTITION
        * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        df.select(
            key.alias("key"),
            F.shiftrightunsigned(F.xxhash64(row_id), 64 - _SAMPLE_HASH_BITS).alias(
                "draw"
            ),
        )
        .filter(
            f"draw < {2**_SAMPLE_HASH_BITS * MIN_HOT_KEY_HITS // get_hot_group_threshold(spark)}"
        )
        .groupBy(F.expr(f"draw % {num_buckets}"))
        .agg(F.expr("min_by(key, draw) AS key"))
        .orderBy("key")
        .limit(num_buckets)
    )


def find_hot_values_in_sample(sampled_values: Iterable[int]) -> dict[int, int]:
    """Return the hit count of each value sampled at least ``MIN_HOT_KEY_HITS`` times."""
    return {
        value: hits
        for value, hits in Counter(sampled_values).items()
        if hits >= MIN_HOT_KEY_HITS
    }


def detect_hot_values(df: DataFrame, key: Column) -> dict[int, int]:
    """Return the hot values of a non-null integer key with their sample hit counts. Duplicate rows are counted."""
    return find_hot_values_in_sample(
        row.key
        for row in sample_keys(df, key, F.monotonically_increasing_id()).collect()
    )
