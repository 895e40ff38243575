"""K-means segmentation of members by their share of spend in each category."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.business import SPEND_COLUMNS
from tillstone.sources.scratch import materialize

SEGMENTS = 5

# Centroids are initialised with k-means|| (Bahmani et al., 2012): SEED_PASSES rounds of SEED_DRAWS candidates each.
SEED_PASSES = 3
SEED_DRAWS = 10
SEED_RESTARTS = 8
SEED_STEPS = 50

# Iteration stops once at most this fraction of members would be reassigned.
CONVERGENCE_THRESHOLD = 0.005
MAX_PASSES = 200


def member_spend_segments(members: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """Cluster members with positive spend, returning each one's segment and distance to its centroid.

    Each iteration is one aggregation that collects a few values per segment. Sampling uses a hash of
    the customer id, so the clusters do not depend on row order or partitioning.
    """
    profiles = materialize(_build_spend_profiles(members))
    centroids = _init_centroids(*_sample_candidate_centroids(profiles), segments)
    means, _ = _update_centroids(profiles, centroids, centroids)
    for _ in range(MAX_PASSES):
        next_centroids = _topped_up(profiles, means, segments)
        next_means, reassigned_fraction = _update_centroids(
            profiles, next_centroids, centroids
        )
        if reassigned_fraction <= CONVERGENCE_THRESHOLD and len(next_centroids) == len(
            means
        ) == len(centroids):
            break
        centroids, means = next_centroids, next_means
    else:
        raise ArithmeticError(f"the segments did not settle in {MAX_PASSES} passes")

    assigned = _assign_nearest_centroid(profiles, "segment", centroids)
    return assigned.select(
        "customer_id", "segment", _distance_to_centroid(means).alias("distance")
    )


def _build_spend_profiles(members: DataFrame) -> DataFrame:
    """Compute each category's share of a member's spend, treating null and negative amounts as 0."""
    amounts = members.withColumns(
        {name: F.expr(f"greatest(rint({name} * 100), 0)") for name in SPEND_COLUMNS}
    )
    spenders = amounts.withColumn("spend", F.expr(" + ".join(SPEND_COLUMNS))).filter(
        "spend > 0"
    )
    return spenders.selectExpr(
        "customer_id",
        *(f"coalesce({name} / spend, 0) AS {name}" for name in SPEND_COLUMNS),
    )


def _sample_candidate_centroids(profiles: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return a few dozen candidate centroids (cluster means) and the member count of each.

    Each round gives every member an exponentially distributed sort key whose rate is the squared distance to
    the nearest candidate. Taking the smallest keys yields a weighted sample without summing the weights.
    """
    candidates = np.empty((0, len(SPEND_COLUMNS)))
    for seed in range(SEED_PASSES):
        sq_distance = (
            F.array_min(_centroid_costs(candidates))
            + sum(F.col(name) ** 2 for name in SPEND_COLUMNS)
            if seed
            else F.lit(1.0)
        )
        sampling_key = F.expr(
            f"-log((shiftrightunsigned(xxhash64({seed}, customer_id), 12) + 1) / {2**52}) / gap"
        )
        eligible = profiles.withColumn("gap", sq_distance).filter("gap > 1e-12")
        candidates = np.vstack(
            [
                candidates,
                *eligible.orderBy(sampling_key, "customer_id")
                .select(*SPEND_COLUMNS)
                .take(SEED_DRAWS),
            ]
        )
        if not len(candidates):
            return candidates, np.empty(0)
    clusters = _assign_nearest_centroid(profiles, "candidate", candidates).groupBy(
        "candidate"
    )
    _, sizes, means = zip(
        *sorted(
            clusters.agg(F.count("*"), F.array(*map(F.avg, SPEND_COLUMNS))).collect()
        )
    )
    return np.round(means, 11), np.array(sizes)


def _centroid_costs(centroids: np.ndarray) -> Column:
    """Return ``|c|^2 - 2 * dot(profile, c)`` per centroid ``c``: the squared distance minus the common ``|profile|^2``."""

    def build_cost_sql(centroid: list[float]) -> str:
        products = (
            f"{2 * share!r}D * {column}"
            for column, share in zip(SPEND_COLUMNS, centroid)
        )
        return " - ".join([f"{sum(share**2 for share in centroid)!r}D", *products])

    return F.expr(f"array({', '.join(map(build_cost_sql, centroids.tolist()))})")


def _assign_nearest_centroid(
    profiles: DataFrame, name: str, centroids: np.ndarray
) -> DataFrame:
    """Add the zero-based index of the nearest centroid as column ``name``."""
    with_costs = profiles.withColumn("costs", _centroid_costs(centroids))
    return with_costs.withColumn(
        name, F.expr("int(array_position(costs, array_min(costs))) - 1")
    ).drop("costs")


def _distance_to_centroid(centroids: np.ndarray) -> Column:
    """Return the Euclidean distance from a profile to the centroid of its ``segment``."""
    squared_diffs = [
        f"pow({column} - get(array({', '.join(f'{share!r}D' for share in shares)}), segment), 2)"
        for column, shares in zip(SPEND_COLUMNS, centroids.T.tolist())
    ]
    return F.expr(f"sqrt({' + '.join(squared_diffs)})")


def _update_centroids(
    profiles: DataFrame, centroids: np.ndarray, previous_centroids: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the mean profile of each non-empty cluster and the fraction of members that were reassigned."""
    cluster_stats = (
        _assign_nearest_centroid(
            _assign_nearest_centroid(profiles, "segment", centroids),
            "earlier",
            previous_centroids,
        )
        .groupBy("segment")
        .agg(
            F.count("*"),
            F.expr("count_if(segment <> earlier)"),
            F.array(*map(F.avg, SPEND_COLUMNS)),
        )
        .collect()
    )
    if not cluster_stats:
        return centroids, 0.0
    _, sizes, reassigned_counts, means = zip(*sorted(cluster_stats))
    # Round away floating-point noise, since summation order varies between runs.
    return np.round(means, 13), sum(reassigned_counts) / sum(sizes)


def _topped_up(profiles: DataFrame, centroids: np.ndarray, segments: int) -> np.ndarray:
    """If there are fewer centroids than ``segments``, add the profile farthest from its nearest centroid."""
    if len(centroids) == segments:
        return centroids
    eligible = (
        _assign_nearest_centroid(profiles, "segment", centroids)
        .withColumn("gap", _distance_to_centroid(centroids))
        .filter("gap > 1e-7")
    )
    farthest = (
        eligible.orderBy(F.desc("gap"), "customer_id").select(*SPEND_COLUMNS).take(1)
    )
    return np.vstack([centroids, *farthest])


def _init_centroids(
    candidates: np.ndarray, weights: np.ndarray, segments: int
) -> np.ndarray:
    """Return centroids from the best of several weighted k-means++ runs; fewer if there are too few candidates."""
    if not len(candidates):
        return np.zeros((1, len(SPEND_COLUMNS)))
    rng = np.random.default_rng(0)
    runs = []
    for _ in range(SEED_RESTARTS):
        centroids = []
        sq_distances = np.full(len(candidates), 2.0)
        while len(centroids) < segments and sq_distances.any():
            centroids.append(
                rng.choice(
                    candidates, p=sq_distances * weights / (sq_distances @ weights)
                )
            )
            sq_distances = np.minimum(
                sq_distances, np.square(candidates - centroids[-1]).sum(axis=1)
            )
        runs.append(_run_weighted_kmeans(candidates, weights, np.array(centroids)))
    return min(runs, key=lambda run: run[0])[1]


def _run_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm on weighted points and return the cost (up to a constant) and final centroids."""
    for _ in range(SEED_STEPS):
        costs = np.square(centroids).sum(axis=1) - 2 * points @ centroids.T
        labels = costs.argmin(axis=1)
        means = np.array(
            [
                np.average(points, 0, weights * (labels == segment))
                for segment in np.unique(labels)
            ]
        )
        if np.array_equal(means, centroids):
            break
        centroids = means
    return costs.min(axis=1) @ weights, centroids
