"""A member churn scorecard using logistic regression on binned features.

Members in the same bins have identical features, so one aggregation reduces them to counts per
combination of bins (at most 26,400). Fitting on those counts is equivalent to fitting on all members.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.business import TIERS
from tillstone.sources.scratch import materialize

HORIZON_DAYS = 90
HOLDOUT_MODULUS = 5

# Each edge is the inclusive lower bound of the feature's next bin. Nulls get a separate bin.
FEATURE_BIN_EDGES = {
    "days_away": (4, 8, 15, 22, 31, 46, 61, 91, 181),
    "visits_per_year": (8, 13, 18, 24, 32, 42, 55, 75),
    "tenure_days": (180, 365, 1095, 2555),
    "lifetime_spend": (500, 2_000, 5_000, 10_000, 25_000, 50_000),
    "tier_number": (1, 2, 3),
}

RIDGE_PENALTY = 2.0
MAX_NEWTON_STEPS = 100


def churn_scores(
    members: DataFrame, receipt_lines: DataFrame, as_of: date
) -> DataFrame:
    """Return each member's ``churned`` label, ``held_out`` flag and predicted churn probability.

    A member has churned if they have no receipt lines in the 90 days after ``as_of``. Features come only
    from the member table, so the same scorecard could score members before that window has ended.
    """
    examples = materialize(_build_labelled_examples(members, receipt_lines, as_of))
    counts = (
        examples.filter("NOT held_out")
        .groupBy(*FEATURE_BIN_EDGES)
        .agg(F.count("*").alias("members"), F.count_if("churned").alias("churners"))
        .toArrow()
        .sort_by([(name, "ascending") for name in FEATURE_BIN_EDGES])
    )
    intercept, scorecard = _fit_scorecard(
        {name: counts[name].to_numpy() for name in counts.column_names}
    )
    logit = sum(
        (
            F.get(F.lit(bin_scores), F.col(name))
            for name, bin_scores in scorecard.items()
        ),
        F.lit(intercept),
    )
    return examples.select(
        "customer_id",
        "churned",
        "held_out",
        (1 / (1 + F.exp(-logit))).alias("churn_probability"),
    )


def _build_labelled_examples(
    members: DataFrame, receipt_lines: DataFrame, as_of: date
) -> DataFrame:
    start, end = (as_of + timedelta(days=days) for days in (1, HORIZON_DAYS + 1))
    horizon_lines = receipt_lines.filter(
        f"sold_at >= TIMESTAMP_NTZ '{start}' AND sold_at < TIMESTAMP_NTZ '{end}'"
    )
    visitors = (
        horizon_lines.select("customer_id")
        .distinct()
        .withColumn("visited", F.lit(True))
    )
    tenure_sql = f"datediff(DATE '{as_of}', member_since)"
    features = members.join(visitors, "customer_id", "left").withColumns(
        {
            "days_away": F.expr(f"datediff(DATE '{as_of}', last_visit_date)"),
            "visits_per_year": F.expr(
                f"365D * total_visits / IF({tenure_sql} < 30, 30, {tenure_sql})"
            ),
            "tenure_days": F.expr(tenure_sql),
            "tier_number": F.array_position(
                F.lit(list(TIERS)), F.col("membership_tier")
            ),
        }
    )
    return features.select(
        "customer_id",
        F.isnull("visited").alias("churned"),
        F.expr(
            f"pmod(xxhash64('hold out', customer_id), {HOLDOUT_MODULUS}) = 0 AS held_out"
        ),
        *(_bin_feature(name, edges) for name, edges in FEATURE_BIN_EDGES.items()),
    )


def _bin_feature(name: str, edges: tuple[int, ...]) -> Column:
    bin_index_sql = " + ".join(f"int({name} >= {edge})" for edge in edges)
    return F.expr(f"coalesce({bin_index_sql}, {len(edges) + 1}) AS {name}")


def _fit_scorecard(
    counts: dict[str, np.ndarray],
) -> tuple[float, dict[str, list[float]]]:
    """Fit the intercept and each feature's per-bin scores using Newton's method.

    Each weight is the difference between adjacent bins, so the ridge penalty smooths scores across bins.
    """
    encodings = {}
    for name, edges in FEATURE_BIN_EDGES.items():
        encodings[name] = np.tri(len(edges) + 2, len(edges) + 1, -1)
        encodings[name][-1, :-1] = 0.5
    members = counts["members"]
    churners = counts["churners"]
    design = np.hstack(
        [
            np.ones((len(members), 1)),
            *(enc[counts[name]] for name, enc in encodings.items()),
        ]
    )

    weights = np.zeros(design.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (churners - members * probs) - RIDGE_PENALTY * weights
        hessian = (
            design.T * (members * probs * (1 - probs))
        ) @ design + RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights += step
        if np.abs(step).max() < 1e-9:
            break

    feature_weights = np.split(
        weights[1:], np.cumsum([enc.shape[1] for enc in encodings.values()])
    )
    return float(weights[0]), {
        name: (enc @ w).tolist()
        for (name, enc), w in zip(encodings.items(), feature_weights)
    }
