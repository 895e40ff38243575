"""Connected components by randomised graph contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020): every node is
relabelled with the minimum of itself and its neighbours under a random ordering. Adjacent nodes merge,
and each iteration is expected to remove a constant fraction of the nodes, so paths of any length
converge in O(log n) iterations, with total work close to that of the first.

Each ordering is used for two consecutive iterations. The first moves a star's minimum label to its
centre and the second propagates it to all leaves, whereas a new ordering would only halve the star.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.operators.joins import compute_salt_buckets, salted_join
from tillstone.sources.scratch import materialize, working_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with a representative node of its ``component``.

    Nodes with only self-loops are excluded. Each iteration is checkpointed, so losing an executor
    recomputes at most one iteration. Adjacency lists are never collected: a high-degree node's
    neighbours are reduced by partial aggregation, and its edges are salted in the joins.
    """
    with working_tables(edges.sparkSession, "components") as checkpoint:
        edges = checkpoint(_simplify_edges(edges))
        iterations = []
        while not edges.isEmpty():
            representatives = checkpoint(
                _select_representatives(edges, seed=len(iterations) // 2)
            )
            mapping, salt_buckets = representatives.drop(
                "degree"
            ), compute_salt_buckets(representatives, "node", "degree")
            iterations.append((mapping, salt_buckets))
            edges = checkpoint(
                _simplify_edges(
                    _relabel_nodes(
                        _relabel_nodes(edges, "a", mapping, salt_buckets),
                        "b",
                        mapping,
                        salt_buckets,
                    )
                )
            )

        # Compose the mappings from the last (smallest) to the first to keep most of these joins small.
        labels = edges.toDF("node", "component").limit(0)
        for mapping, salt_buckets in reversed(iterations):
            labels = _relabel_nodes(mapping, "component", labels, salt_buckets)
        return materialize(labels)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's ``degree`` and representative: itself or a neighbour, whichever has the lowest seeded hash."""
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    node_key, neighbour_key = (
        F.struct(
            F.xxhash64(F.lit(seed), column).alias("draw"), F.col(column).alias("name")
        )
        for column in ("node", "neighbour")
    )
    representative = F.least(node_key, F.min(neighbour_key))["name"]
    return directed_edges.groupBy("node").agg(
        representative.alias("component"), F.count("*").alias("degree")
    )


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, salt_buckets: Mapping[int, int]
) -> DataFrame:
    """Replace the nodes in ``column`` with their labels from ``mapping``, leaving unmatched nodes unchanged."""
    joined = salted_join(
        df, mapping.toDF(column, "_new"), column, df.columns, "left", salt_buckets
    )
    return joined.withColumn(column, F.coalesce("_new", column)).select(*df.columns)
