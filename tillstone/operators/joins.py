"""Join helpers that handle data skew and null keys."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.operators.sampling import get_hot_group_threshold, detect_hot_values

# Maximum number of 64-bit words in the filter used by ``prefilter_by_bloom``, regardless of the key count.
BLOOM_FILTER_WORDS = 2**21

# Salt at most this many of the most frequent keys; any other key accounts for less than 0.1% of all rows.
MAX_SALTED_KEYS = 1024

MAX_BROADCAST_ROWS = 500_000

# ``prefilter_by_key_ranges`` splits the key range into this many buckets and skips the widest gaps between them.
RANGE_BUCKETS = 4_096
MAX_SKIPPED_GAPS = 31


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_cols: Sequence[Column | str],
    how: str = "inner",
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join to a lookup with unique keys, salting hot keys to reduce skew.

    Rows with a hot key are assigned to salt buckets by hashing ``salt_cols``, with one bucket per occurrence of
    the key in the sample. Only lookup rows for hot keys are replicated; without hot keys this is a plain join.
    If key counts are available, pass the result of ``compute_salt_buckets`` as ``hot`` to skip sampling.
    """
    key_hash = F.xxhash64(key)
    hot_keys = detect_hot_values(skewed_df, key_hash) if hot is None else hot
    if not hot_keys:
        return skewed_df.join(lookup_df, key, how)

    bucket_counts = F.expr(
        f"map({', '.join(f'{hash_value}L, {count}' for hash_value, count in hot_keys.items())})"
    )
    num_buckets = F.when(key_hash.isin(*hot_keys), bucket_counts[key_hash]).otherwise(1)
    salted_df = skewed_df.withColumn("_lane", F.pmod(F.hash(*salt_cols), num_buckets))
    replicated_df = lookup_df.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [key, "_lane"], how).drop("_lane")


def compute_salt_buckets(key_counts: DataFrame, key: str, count: str) -> dict[int, int]:
    """Map the hashes of the hot keys with the largest ``count`` to their salt bucket counts for ``salted_join``."""
    spark = key_counts.sparkSession
    bucket_size = get_hot_group_threshold(spark)
    max_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = (
        key_counts.filter(F.col(count) > bucket_size)
        .orderBy(F.desc(count))
        .limit(MAX_SALTED_KEYS)
    )
    rows = hot_keys.select(
        F.xxhash64(key), F.least(F.ceil(F.col(count) / bucket_size), F.lit(max_buckets))
    ).collect()
    return dict(reversed(rows))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow DataFrame and broadcast it if it has at most ``MAX_BROADCAST_ROWS``; otherwise joins shuffle."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def prefilter_by_bloom(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Use a Bloom filter to keep rows whose ``key`` may be in ``keys_df``, without shuffling ``df``.

    The false positive rate grows with the number of keys, so an exact join must follow.
    """
    return apply_bloom_filter(df, build_bloom_filter(keys_df, key), key)


def build_bloom_filter(keys_df: DataFrame, key: str) -> DataFrame:
    """Build a fixed-size Bloom filter that sets three bits per key, as a DataFrame of 64-bit words."""
    index, mask = _bloom_index_and_mask(key)
    return keys_df.groupBy(index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))


def apply_bloom_filter(df: DataFrame, bloom: DataFrame, key: str) -> DataFrame:
    """Broadcast a filter from ``build_bloom_filter`` and keep the rows whose ``key`` passes it."""
    index, mask = _bloom_index_and_mask(key)
    return df.join(
        F.broadcast(bloom),
        [index == F.col("_word"), F.col("_bits").bitwiseAND(mask) == mask],
        "left_semi",
    )


def _bloom_index_and_mask(key: str) -> tuple[Column, Column]:
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    return F.expr(f"pmod(xxhash64({key}), {BLOOM_FILTER_WORDS})"), F.expr(mask_sql)


def prefilter_by_key_ranges(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Apply range predicates and ``prefilter_by_bloom`` to data stored roughly sorted by an integer ``key``.

    A few ranges covering the keys are pushed down to the scan, so it skips large gaps, such as those between
    current keys and late-arriving ones. ``keys_df`` is read three times.
    """
    min_max_aggs = F.min(key), F.max(key)
    min_key, max_key = keys_df.agg(*min_max_aggs).first()
    if min_key is None:
        return df.limit(0)
    buckets = (
        keys_df.groupBy(F.expr(f"{key} DIV {(max_key - min_key) // RANGE_BUCKETS + 1}"))
        .agg(*min_max_aggs)
        .collect()
    )
    gaps = [
        (prev_bucket[2], next_bucket[1])
        for prev_bucket, next_bucket in pairwise(sorted(buckets))
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[:MAX_SKIPPED_GAPS]
    bounds = [
        min_key,
        *(bound for gap in sorted(widest_gaps) for bound in gap),
        max_key,
    ]
    in_ranges = reduce(or_, map(F.col(key).between, bounds[::2], bounds[1::2]))
    return prefilter_by_bloom(df.filter(in_ranges), keys_df, key)


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Run an inner, left, semi or anti join on ``join_keys`` using null-safe equality."""
    right_aliases = {name: f"_right_{name}" for name in join_keys}
    condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )
