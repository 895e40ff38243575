"""Near-duplicate detection using MinHash LSH, odd sketches and exact Jaccard verification.

Identical texts are deduplicated into one node. Nodes that share an LSH band are candidates, odd sketches filter
out dissimilar pairs, and each edge is verified on the full shingle sets. A bucket's pairs are never materialized:

1. Each node is compared with one hub: the best-connected of its buckets' hubs that has a similar sketch.
   This links any number of copies to their original, as one component, with one comparison per copy.
2. Buckets that still span several components are pruned using shingles exclusive to one component. A node is
   dropped if its exclusive shingle count, together with the lowest count in its neighbourhood, makes the threshold
   unreachable. This clears hot buckets caused by a shared passage or by many instances of one template.
3. The remaining nodes outside a bucket's largest component are compared with the rest in tiles of bounded
   size. Each tile emits only edges that merge separate components.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstone.llm.batches import Columns, map_slices
from tillstone.llm.odd_sketches import SimilarityConfig, sketch_distance
from tillstone.llm.words import factorize_rows
from tillstone.operators.components import connected_components
from tillstone.operators.joins import (
    broadcast_if_small,
    compute_salt_buckets,
    prefilter_by_bloom,
    salted_join,
)
from tillstone.sources.scratch import Store, materialize, working_tables

# Each side of a tile holds about TILE_TEXTS texts, or fewer long texts totalling about TILE_SHINGLES shingles.
TILE_TEXTS = 64
TILE_SHINGLES = 2**18


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group rows of ``doc_id`` and ``text`` into connected components of similar texts.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the group's minimum id), ``kept`` (true for the document
    with that id) and the text's ``digest``. A text that is null or has no words matches nothing.
    Duplicate rows get the same result. Null ids sort last, and ties on id are broken by digest.
    Empty input returns an empty result.
    """
    docs = docs.select("doc_id", "text", _digest(F.col("text")).alias("digest"))
    with working_tables(docs.sparkSession, "near_duplicates") as store:
        fingerprints = store(
            docs.withColumn("print", similarity.fingerprint("text")).select(
                "doc_id", "digest", "print.*"
            )
        )
        nodes = store(_build_text_nodes(fingerprints))
        members, hot_bands = _find_shared_buckets(nodes, store)
        texts = store(
            _join_candidate_texts(
                store(nodes.drop("bands").join(members, "node", "left_semi")), docs
            )
        )

        hub_edges = store(
            _find_verified_edges(
                _build_hub_neighbourhoods(members, texts, hot_bands, similarity, store),
                texts,
                similarity,
                store,
            )
        )
        mixed_members = store(_find_mixed_buckets(members, hub_edges, hot_bands))
        cross_edges = _find_verified_edges(
            _build_cross_component_neighbourhoods(
                mixed_members, texts, similarity, store
            ),
            texts,
            similarity,
            store,
        )
        return materialize(
            _assign_groups(
                fingerprints,
                nodes,
                connected_components(hub_edges.union(cross_edges)),
                store,
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per group from ``find_near_duplicate_groups``, also removing exact duplicate rows."""
    groups = (
        find_near_duplicate_groups(docs, similarity)
        .groupBy("doc_id", "digest", "kept")
        .count()
    )
    duplicate_keys = materialize(groups.filter("NOT kept OR count > 1"))

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        join_condition = [
            docs["doc_id"].eqNullSafe(keys["doc_id"]),
            _digest(docs["text"]) == keys["digest"],
        ]
        return docs.join(broadcast_if_small(keys), join_condition, how)

    unique_docs = filter_by_keys(duplicate_keys, "left_anti")
    repeated_kept_keys = duplicate_keys.filter("kept")
    if repeated_kept_keys.isEmpty():
        return unique_docs
    deduplicated = (
        filter_by_keys(repeated_kept_keys, "left_semi")
        .groupBy("doc_id", _digest(F.col("text")))
        .agg(F.min(F.struct("*")).alias("row"))
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _digest(text: Column) -> Column:
    return F.coalesce(F.unhex(F.sha2(text, 256)), F.lit(b""))


def _build_text_nodes(fingerprints: DataFrame) -> DataFrame:
    """Return a ``node`` id per distinct non-blank text, with its fingerprint, minimum id and number of ``copies``."""
    fingerprint_cols = (
        F.first(name).alias(name) for name in ("n_shingles", "bands", "sketch")
    )
    by_digest = fingerprints.filter("n_shingles > 0").groupBy("digest")
    distinct_texts = by_digest.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), *fingerprint_cols
    )
    return distinct_texts.withColumn("node", F.monotonically_increasing_id())


def _find_shared_buckets(
    nodes: DataFrame, store: Store
) -> tuple[DataFrame, Mapping[int, int]]:
    """Return each node's shared ``band`` keys with their total bucket size (``mates``), and the hot keys to salt."""
    band_keys = nodes.select("node", F.explode("bands").alias("band"))
    bucket_sizes = store(band_keys.groupBy("band").count().filter("count > 1"))
    hot_bands = compute_salt_buckets(bucket_sizes, "band", "count")
    members = salted_join(
        prefilter_by_bloom(band_keys, bucket_sizes, "band"),
        bucket_sizes,
        "band",
        ["node"],
        hot=hot_bands,
    )
    return (
        store(
            members.withColumn("mates", F.sum("count").over(Window.partitionBy("node")))
        ),
        hot_bands,
    )


def _join_candidate_texts(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    texts = prefilter_by_bloom(
        docs.select("digest", "text"), candidates, "digest"
    ).dropDuplicates(["digest"])
    return candidates.join(texts, "digest").select(
        "node", "n_shingles", "sketch", "text"
    )


def _build_hub_neighbourhoods(
    members: DataFrame,
    texts: DataFrame,
    hot_bands: Mapping[int, int],
    similarity: SimilarityConfig,
    store: Store,
) -> DataFrame:
    """Build neighbourhoods that compare each hub, as the query node (``asks``), with the nodes assigned to it."""
    best_hub = F.max(F.struct("mates", F.col("node").alias("hub"), "count")).alias(
        "best"
    )
    hubs = store(members.groupBy("band").agg(best_hub).select("band", "best.*"))
    candidates = salted_join(
        members.select("band", "node"), hubs, "band", ["node"], hot=hot_bands
    )
    candidates = (
        candidates.filter("node <> hub").select("node", "hub", "mates").distinct()
    )

    sketches = texts.select("node", "sketch")
    hot_hubs = compute_salt_buckets(hubs, "hub", "count")
    sketch_pairs = salted_join(
        candidates.join(sketches, "node"),
        sketches.toDF("hub", "other"),
        "hub",
        ["node"],
        hot=hot_hubs,
    )
    close_pairs = sketch_pairs.filter(
        sketch_distance("sketch", "other") <= similarity.distance_limit()
    )
    assignments = close_pairs.groupBy("node").agg(
        F.max(F.struct("mates", "hub"))["hub"].alias("hub")
    )
    sides = assignments.selectExpr(
        "hub", "stack(2, hub, true, node, false) AS (node, asks)"
    ).distinct()
    return sides.withColumn("family", F.col("node"))


def _find_mixed_buckets(
    members: DataFrame, hub_edges: DataFrame, hot_bands: Mapping[int, int]
) -> DataFrame:
    """Return each ``node`` in a multi-component bucket, its component (``family``) and the bucket's largest (``hub``).

    Buckets with the same largest component are merged, so it is compared with other nodes once rather than per band.
    """
    components = members.select("band", "node").join(
        hub_edges.toDF("family", "node"), "node", "left"
    )
    components = components.withColumn("family", F.coalesce("family", "node"))
    sizes_by_band = components.groupBy("band", "family").count().groupBy("band")
    bucket_stats = sizes_by_band.agg(
        F.max(F.struct("count", "family"))["family"].alias("hub"),
        F.count("*").alias("families"),
    )
    mixed_members = salted_join(
        components, bucket_stats.filter("families > 1"), "band", ["node"], hot=hot_bands
    )
    return mixed_members.select("hub", "node", "family").distinct()


def _build_cross_component_neighbourhoods(
    mixed_members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    store: Store,
) -> DataFrame:
    """Build neighbourhoods that compare nodes outside the largest component with all nodes that could still match.

    Either node's exclusive shingles are in a pair's union but not its intersection, so pruning loses no edges.
    """

    def can_meet_threshold(other_exclusive_count: Column | int) -> Column:
        size = F.col("n_shingles")
        return 100 * (size - F.col("private")) >= similarity.percent * (
            size + other_exclusive_count
        )

    with_counts = mixed_members.join(
        _count_exclusive_shingles(mixed_members, texts, similarity, store), "node"
    )
    candidates = store(with_counts.filter(can_meet_threshold(0)))
    hub_stats = candidates.groupBy("hub").agg(
        F.min("private").alias("fewest"), F.count("*").alias("nodes")
    )
    with_stats = salted_join(
        candidates,
        hub_stats,
        "hub",
        ["node"],
        hot=compute_salt_buckets(hub_stats, "hub", "nodes"),
    )
    is_query = F.expr(
        "explode(IF(family = hub, array(false), array(false, true))) AS asks"
    )
    return with_stats.filter(can_meet_threshold(F.col("fewest"))).select(
        *mixed_members.columns, is_query
    )


def _count_exclusive_shingles(
    mixed_members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    store: Store,
) -> DataFrame:
    """Return each node's ``n_shingles`` and how many occur in no other component of ``mixed_members`` (``private``)."""

    def explode_shingles(rows: pa.RecordBatch) -> Columns:
        sizes, hashes = similarity.shingle_hashes(rows["text"])
        key_columns = {
            name: np.repeat(rows[name].to_numpy(), sizes) for name in ("node", "family")
        }
        return {**key_columns, "shingle": hashes.view(np.int64)}

    candidate_texts = texts.select("node", "text").join(
        mixed_members.select("node", "family").distinct(), "node"
    )
    shingles = map_slices(
        candidate_texts, explode_shingles, "node bigint, family bigint, shingle bigint"
    )
    is_exclusive = F.expr("min(family) = max(family) AS private")
    shingle_stats = store(
        shingles.groupBy("shingle").agg(is_exclusive, F.count("*").alias("n"))
    )
    hot_shingles = compute_salt_buckets(shingle_stats, "shingle", "n")
    exclusive_shingles = salted_join(
        shingles,
        shingle_stats.filter("private"),
        "shingle",
        ["node"],
        "left_semi",
        hot_shingles,
    )
    counts = texts.select("node", "n_shingles").join(
        exclusive_shingles.groupBy("node").count(), "node", "left"
    )
    return counts.select("node", "n_shingles", F.zeroifnull("count").alias("private"))


def _find_verified_edges(
    neighbourhoods: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    store: Store,
) -> DataFrame:
    """Return verified edges ``(a, b)`` from query nodes (``asks``) to the other nodes with the same ``hub``."""
    weights = texts.select(
        "node",
        F.greatest("n_shingles", F.lit(TILE_SHINGLES // TILE_TEXTS)).alias("weight"),
    )
    tile_assignments = store(_seats(store(neighbourhoods.join(weights, "node")), store))
    tile_key = ["hub", "row", "column"]
    tiles = salted_join(tile_assignments, texts, "node", tile_key).groupBy(*tile_key)
    distance_limit = similarity.distance_limit()
    return tiles.applyInArrow(
        lambda tile: _verify_candidate_pairs(tile, similarity, distance_limit),
        "a bigint, b bigint",
    )


def _seats(sides: DataFrame, store: Store) -> DataFrame:
    """Assign nodes to tiles by hashing query nodes to the rows of a grid and the other nodes to its columns."""
    grid_sizes = sides.groupBy("hub").agg(
        F.expr(f"ceil(sum(weight) FILTER (WHERE asks) / {TILE_SHINGLES}) AS rows"),
        F.expr(
            f"ceil(sum(weight) FILTER (WHERE NOT asks) / {TILE_SHINGLES}) AS columns"
        ),
        F.count("*").alias("nodes"),
    )
    grids = store(grid_sizes.dropna())
    assigned = salted_join(
        sides, grids, "hub", ["node"], hot=compute_salt_buckets(grids, "hub", "nodes")
    ).selectExpr(
        *sides.columns,
        "pmod(xxhash64(node), IF(asks, rows, columns)) AS own",
        "IF(asks, columns, rows) - 1 AS last",
    )
    # Explode in two steps to keep the arrays small, even when comparing against the largest component.
    pages = assigned.withColumn("page", F.expr("explode(sequence(0, last, 1024))"))
    replicated = pages.withColumn(
        "other", F.expr("explode(sequence(page, least(page + 1023, last)))")
    )
    return replicated.selectExpr(
        *sides.columns, "IF(asks, own, other) AS row", "IF(asks, other, own) AS column"
    )


def _verify_candidate_pairs(
    tile: pa.Table, similarity: SimilarityConfig, distance_limit: int
) -> pa.Table:
    """Check exact Jaccard similarity for pairs with close sketches, and emit one edge per component merge."""
    nodes, is_query, components = (
        tile[name].to_numpy().copy() for name in ("node", "asks", "family")
    )
    sketches = (
        tile["sketch"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    _, sizes, ids = similarity.shingled(tile["text"].combine_chunks())
    shingles = factorize_rows(*ids)
    offsets = np.cumsum(sizes) - sizes

    edges = []
    for query_idx in np.flatnonzero(is_query):
        is_close = (
            np.bitwise_count((sketches ^ sketches[query_idx]).view(np.uint64)).sum(
                axis=1
            )
            <= distance_limit
        )
        is_candidate = is_close & ~is_query & (components != components[query_idx])
        if not is_candidate.any():
            continue
        in_query = np.zeros(len(shingles), bool)
        in_query[
            shingles[offsets[query_idx] : offsets[query_idx] + sizes[query_idx]]
        ] = True
        overlap = np.add.reduceat(in_query[shingles], offsets, dtype=np.int64)
        matches = np.flatnonzero(
            is_candidate
            & (
                100 * overlap
                >= similarity.percent * (sizes + sizes[query_idx] - overlap)
            )
        )
        for match_idx in matches:
            if components[match_idx] != components[query_idx]:
                edges.append((nodes[query_idx], nodes[match_idx]))
                components[components == components[match_idx]] = components[query_idx]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"])


def _assign_groups(
    fingerprints: DataFrame, nodes: DataFrame, components: DataFrame, store: Store
) -> DataFrame:
    grouped = nodes.join(components, "node", "left").filter(
        "component IS NOT NULL OR copies > 1"
    )
    grouped = store(
        grouped.selectExpr(
            "digest", "doc_id", "copies", "coalesce(component, node) AS component"
        )
    )
    canonical_doc = F.min(
        F.struct(F.isnull("doc_id").alias("unnumbered"), "doc_id", "digest")
    ).alias("first")
    canonical_by_component = store(
        grouped.groupBy("component").agg(canonical_doc, F.count("*").alias("texts"))
    )
    hot_components = compute_salt_buckets(canonical_by_component, "component", "texts")
    canonical_by_digest = salted_join(
        grouped, canonical_by_component, "component", ["digest"], hot=hot_components
    ).select("digest", "first")
    rows = salted_join(
        fingerprints,
        canonical_by_digest,
        "digest",
        ["doc_id"],
        "left",
        compute_salt_buckets(grouped, "digest", "copies"),
    )
    return rows.selectExpr(
        "doc_id",
        "n_shingles",
        "IF(first IS NULL, doc_id, first.doc_id) AS component_id",
        "first IS NULL OR (doc_id <=> first.doc_id AND digest = first.digest) AS kept",
        "digest",
    )
