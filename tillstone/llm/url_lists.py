"""Match each URL capture against the blocklist and allowlist entries in effect at its fetch time.

A list is a timestamped change log. A ``pattern`` is a domain, which also matches its subdomains, with an
optional prefix of path segments. Each change is valid until the pattern's next change or until it expires.
Timestamps are timezone-naive and share one clock. Only native DataFrame operations are used, no Python UDFs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.operators.joins import prefilter_by_bloom
from tillstone.operators.ordering import last_non_null, next_row, with_window_measures
from tillstone.sources.scratch import materialize

# In ascending priority, used to break ties between changes with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

# Scheme, user, then the host without any leading wildcard, its port, and the path up to a query or fragment.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?(?:\*\.)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build each entry's validity interval ``[valid_from, valid_to)``. A null ``valid_to`` is open-ended.

    ``entries`` has ``pattern``, ``action``, ``category``, ``listed_at`` and ``expires_at`` (null: no expiry).
    Output patterns are normalized, and a pattern's intervals never overlap. A removal only closes the
    previous interval. Entries missing a host, a date or one of the ``ACTIONS`` are ignored. Duplicates
    count once, and ties on timestamp and action priority go to the latest expiry.
    """
    parsed = _with_url_parts(
        entries.select("pattern", "action", "category", "listed_at", "expires_at"),
        "pattern",
    )
    priority = F.array_position(F.lit(list(ACTIONS)), F.col("action"))
    expires_at = F.col("expires_at").cast("timestamp_ntz").alias("expires_at")
    changes = materialize(
        parsed.filter(
            (priority > 0) & F.expr("size(labels) > 0 AND listed_at IS NOT NULL")
        )
        .groupBy(
            _build_pattern(F.col("labels"), F.col("segments")).alias("pattern"),
            F.col("listed_at").cast("timestamp_ntz").alias("valid_from"),
            F.struct(
                F.size("labels").alias("labels"), F.size("segments").alias("segments")
            ).alias("depth"),
        )
        .agg(
            F.max(
                F.struct(
                    priority, F.isnull("expires_at"), expires_at, "category", "action"
                )
            ).alias("change")
        )
    )
    timeline = with_window_measures(
        changes, ["valid_from"], by=["pattern"], following=next_row("valid_from")
    )
    valid_to = F.least("following.valid_from", "change.expires_at").alias("valid_to")
    intervals = timeline.select(
        "pattern", "depth", "change.action", "change.category", "valid_from", valid_to
    )
    return intervals.filter(
        "action <> 'remove' AND (valid_to IS NULL OR valid_to > valid_from)"
    )


def apply_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return whether each capture (``page_id``, ``url``, ``fetched_at``) was ``blocked``, and the matching entry.

    Among active matches from ``build_validity_intervals``, the longest host and then the longest path takes
    precedence, so a blocked site can have an allowed section. Its ``pattern``, ``action``, ``category``,
    ``valid_from`` and ``valid_to`` are returned, or nulls. Hosts match case-insensitively and paths exactly.

    A capture is unmatched and not blocked if it lacks a URL, host or timestamp, or if the list is empty.
    Captures are deduplicated. A null ``page_id`` is treated like any other id.
    """
    captures = captures.select(
        "page_id", "url", F.col("fetched_at").cast("timestamp_ntz")
    )
    intervals = materialize(build_validity_intervals(entries))
    entry = F.struct(
        "depth", "pattern", "action", "category", "valid_from", "valid_to"
    ).alias("entry")

    # As-of join: union lookups and interval starts into one timeline per pattern, then forward-fill the latest
    # start. This avoids joining each capture to a pattern's full history, and skewed patterns are split into slices.
    starts = intervals.select("pattern", F.col("valid_from").alias("at"), entry)
    lookups = prefilter_by_bloom(
        _explode_candidate_patterns(captures, intervals), intervals, "pattern"
    ).withColumn("at", F.col("fetched_at"))
    timeline = materialize(starts.unionByName(lookups, allowMissingColumns=True))
    sort_keys = ["at", F.isnull("entry"), F.xxhash64("page_id", "url")]
    matched = with_window_measures(
        timeline, sort_keys, by=["pattern"], latest=last_non_null("entry")
    )
    active_matches = matched.filter(
        "entry IS NULL AND latest IS NOT NULL AND (at < latest.valid_to) IS NOT FALSE"
    )

    candidates = active_matches.select(*captures.columns, "latest").unionByName(
        captures, allowMissingColumns=True
    )
    best_matches = candidates.groupBy(*captures.columns).agg(
        F.max("latest").alias("entry")
    )
    blocked = F.col("entry.action").eqNullSafe("block").alias("blocked")
    return best_matches.select(*captures.columns, blocked, "entry.*").drop("depth")


def _explode_candidate_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each capture into one row per candidate ``pattern``, limited to the depths present in the list."""
    parsed = _with_url_parts(captures.filter("fetched_at IS NOT NULL"), "url")
    depths = intervals.agg(F.collect_set("depth")).scalar()
    exploded = parsed.withColumn("depths", depths).withColumn(
        "depth", F.explode("depths")
    )
    candidates = exploded.filter(
        "depth.labels <= size(labels) AND depth.segments <= size(segments)"
    )
    pattern_parts = F.expr("slice(labels, -depth.labels, depth.labels)"), F.expr(
        "slice(segments, 1, depth.segments)"
    )
    return candidates.select(
        *captures.columns, _build_pattern(*pattern_parts).alias("pattern")
    )


def _with_url_parts(df: DataFrame, url_column: str) -> DataFrame:
    """Add a URL's host ``labels`` and path ``segments`` as array columns, dropping empty elements."""
    host = F.lower(F.regexp_extract(url_column, _URL_PATTERN, 1))
    path = F.regexp_extract(url_column, _URL_PATTERN, 2)
    parts = {"labels": F.split(host, r"\."), "segments": F.split(path, "/")}
    return df.withColumns(
        {name: F.array_remove(column, "") for name, column in parts.items()}
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)
