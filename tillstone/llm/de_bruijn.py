"""Detect duplicate word spans by compacting a De Bruijn graph with joins.

Every window of words, or k-mer, is an edge from its first k - 1 words to its last k - 1. An edge extends
its predecessor if the two always occur together, and the maximal such chains of repeated edges are
the graph's nonbranching paths. A path always occurs in full, so a single join on its first edge
finds all its occurrences.

Edges are keyed by fingerprint and store the position of their first occurrence. The words at both
positions are compared in a final step, so fingerprint collisions cost time but do not affect results.

The input is a DataFrame of passages, each with ``text`` (words joined by single spaces, at most
``PASSAGE_WINDOWS`` windows) and a numeric ``passage`` id that defines their order.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstone.llm.batches import Columns, map_slices
from tillstone.llm.words import Words
from tillstone.operators.joins import compute_salt_buckets, salted_join
from tillstone.sources.scratch import Store

# A window's global position is its passage id times this value, plus its offset within the passage.
PASSAGE_WINDOWS = 512


def find_duplicate_windows(
    passages: DataFrame, window: int, store: Store, fingerprint_bits: int = 63
) -> DataFrame:
    """Find windows that duplicate an earlier one, as spans of ``length`` windows from ``offset`` in ``passage``."""
    occurrences = _kmer_occurrences(passages, window, fingerprint_bits)
    edges = store(find_repeated_edges(occurrences))
    paths = store(compact_nonbranching_paths(edges))
    hot_keys = compute_salt_buckets(edges, "kmer", "uses")
    path_matches = salted_join(occurrences, paths, "kmer", ["at"], hot=hot_keys).filter(
        "at <> origin"
    )
    spans = store(
        _verify_spans(store(_merge_adjacent_spans(path_matches)), passages, window)
    )

    duplicates = spans.filter("verified").select("at", "length")
    mismatched_spans = spans.filter("NOT verified")
    if not mismatched_spans.isEmpty():
        duplicates = duplicates.union(
            _resolve_hash_collisions(mismatched_spans, passages, window)
        )
    return duplicates.select(
        _passage_id("at").alias("passage"),
        (F.col("at") % PASSAGE_WINDOWS).alias("offset"),
        "length",
    )


def find_repeated_edges(occurrences: DataFrame) -> DataFrame:
    """Return each repeated ``kmer`` with its count (``uses``) and first position (``origin``).

    ``one_way_in`` is true if it is always preceded by the same edge.
    """
    edges = occurrences.groupBy("kmer").agg(
        F.count("*").alias("uses"),
        F.min("at").alias("origin"),
        F.expr("min(before) = max(before) AS one_way_in"),
    )
    return edges.filter("uses > 1")


def compact_nonbranching_paths(edges: DataFrame) -> DataFrame:
    """Compact the output of ``find_repeated_edges`` into nonbranching paths.

    Each path has the ``kmer``, ``uses`` and ``origin`` of its first edge, and a ``length`` in edges.

    Self-joining each edge to the one that extends it leaves only first and last edges unmatched. A path
    occupies consecutive positions, so its last edge is the next endpoint after its first, and no
    pointer jumping is needed.
    """
    join_condition = F.expr(
        "next.origin = edge.origin + 1 AND next.one_way_in AND next.uses = edge.uses"
    )
    joined = (
        edges.select("origin", "uses")
        .alias("edge")
        .join(edges.alias("next"), join_condition, "full")
    )
    endpoints = joined.filter("edge.origin IS NULL OR next.origin IS NULL").selectExpr(
        "next.kmer",
        "next.uses",
        "coalesce(next.origin, edge.origin) AS origin",
        "next.origin IS NULL AS is_last",
    )
    window_spec = Window.partitionBy(_passage_id("origin")).orderBy("origin", "is_last")
    with_length = endpoints.withColumn(
        "length", F.lead("origin").over(window_spec) - F.col("origin") + 1
    )
    return with_length.filter("NOT is_last").drop("is_last")


def _passage_id(position_col: str) -> Column:
    return F.expr(f"{position_col} DIV {PASSAGE_WINDOWS}")


def _words_at(position_col: str, window: int) -> Column:
    """Extract the words of the passage ``text`` covered by ``length`` windows starting at ``position_col``."""
    word_count_sql = f"int(length + {window - 1})"
    prefix_sql = f"substring_index(text, ' ', int({position_col} % {PASSAGE_WINDOWS}) + {word_count_sql})"
    return F.expr(f"substring_index({prefix_sql}, ' ', -{word_count_sql})")


def _kmer_occurrences(
    passages: DataFrame, window: int, fingerprint_bits: int
) -> DataFrame:
    """Return every ``kmer`` occurrence with its position (``at``) and the preceding k-mer (``before``)."""

    def extract_kmers(batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"])
        starts = words.windows(window)
        row_indices = words.owners[starts]
        offsets = starts - words.bounds[row_indices]
        positions = batch["first"].to_numpy()[row_indices] + offsets
        # Fingerprints are odd. A passage's first position is even, so it serves as a unique sentinel predecessor.
        kmers = (
            words.rolling_hashes(window)[starts] >> np.uint64(63 - fingerprint_bits)
        ).view(np.int64) | 1
        return {
            "kmer": kmers,
            "before": np.where(offsets > 0, np.roll(kmers, 1), positions),
            "at": positions,
        }

    with_start = passages.select(
        (F.col("passage") * PASSAGE_WINDOWS).alias("first"), "text"
    )
    return map_slices(
        with_start, extract_kmers, "kmer bigint, before bigint, at bigint"
    )


def _merge_adjacent_spans(path_matches: DataFrame) -> DataFrame:
    """Merge adjacent path matches whose first occurrences are also adjacent."""
    window_spec = Window.partitionBy("passage").orderBy("at")
    at = F.col("at")
    origin = F.col("origin")
    length = F.col("length")
    is_adjacent = (F.lag(at + length).over(window_spec) == at) & (
        F.lag(origin + length).over(window_spec) == origin
    )
    return (
        path_matches.select(
            _passage_id("at").alias("passage"), "at", "origin", "length"
        )
        .withColumn(
            "opens",
            F.when(is_adjacent & (origin % PASSAGE_WINDOWS > 0), None).otherwise(at),
        )
        .withColumn(
            "opens",
            F.max("opens").over(window_spec.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy("passage", "opens")
        .agg(
            F.min("at").alias("at"),
            F.min("origin").alias("origin"),
            F.sum("length").alias("length"),
        )
        .drop("opens")
    )


def _verify_spans(spans: DataFrame, passages: DataFrame, window: int) -> DataFrame:
    """Flag whether each span's words match those at its origin. Only their SHA-256 digest is shuffled to the origin."""
    texts = passages.select("passage", "text")
    spans = spans.withColumn("source", _passage_id("origin"))
    hot_keys = compute_salt_buckets(spans.groupBy("source").count(), "source", "count")
    span_digest, origin_digest = (
        F.unhex(F.sha2(_words_at(column, window), 256)) for column in ("at", "origin")
    )
    with_digest = (
        spans.join(texts, "passage").withColumn("digest", span_digest).drop("text")
    )
    joined = salted_join(
        with_digest, texts.toDF("source", "text"), "source", ["at"], hot=hot_keys
    )
    return joined.select(
        "at", "origin", "length", (F.col("digest") == origin_digest).alias("verified")
    )


def _resolve_hash_collisions(
    mismatched_spans: DataFrame, passages: DataFrame, window: int
) -> DataFrame:
    """Find the true duplicates in spans with fingerprint collisions by comparing each window's text.

    The first occurrence of such a window's words is either its origin or also lies in a mismatched span.
    """
    positions_sql = "explode(concat(sequence(at, at + length - 1), sequence(origin, origin + length - 1))) AS at"
    windows = mismatched_spans.selectExpr(positions_sql, "1L AS length").distinct()
    with_text = windows.join(passages, _passage_id("at") == F.col("passage"))
    first_occurrences = with_text.groupBy(_words_at("at", window)).agg(
        F.min("at").alias("at")
    )
    return windows.join(first_occurrences, "at", "left_anti")
