"""Validate the ML models against holdout data or their mathematical invariants."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_dataframe, read_rows, run_sql
from tillstone.business import DEFAULT_PERIOD, SPEND_COLUMNS, month_start
from tillstone.operators.learning import churn, factor_fit, forecast, queries, segments
from tillstone.sources.tables import MEMBERS, RECEIPT_LINES, SALES

NOVEMBER = date(2025, 11, 1)


def test_every_member_is_labelled_and_scored(spark, folder):
    scores = queries.churn_risk_model(spark, folder).collect()
    labels_sql = """
        SELECT customer_id, NOT EXISTS (
            FROM receipt_lines line
            WHERE line.customer_id = member.customer_id AND sold_at::DATE BETWEEN '2026-02-01' AND '2026-05-01')
        FROM customer_golden_view member
    """
    assert_same_rows(
        [row[:2] for row in scores], run_sql(labels_sql, folder).fetchall()
    )
    assert all(0 < row.churn_probability < 1 for row in scores)


def test_churn_model_auc_and_calibration_on_holdout(spark, sample_folder):
    scores = queries.churn_risk_model(spark, sample_folder).toPandas()
    holdout = scores[scores.held_out]
    churned_scores, retained_scores = (
        holdout.churn_probability[holdout.churned == label].to_numpy()
        for label in (True, False)
    )
    assert 0.15 < scores.held_out.mean() < 0.25
    assert np.mean(churned_scores[:, None] > retained_scores) > 0.75
    assert abs(holdout.churn_probability.mean() - holdout.churned.mean()) < 0.05


def test_holdout_labels_do_not_leak_into_churn_model(spark, sample_folder):
    members = MEMBERS.read(spark, sample_folder)
    lines = RECEIPT_LINES.read(spark, sample_folder)
    scores = churn.churn_scores(members, lines, DEFAULT_PERIOD.as_of)
    training_lines = lines.join(scores.where("held_out"), "customer_id", "left_anti")
    relabelled = churn.churn_scores(members, training_lines, DEFAULT_PERIOD.as_of)
    assert_same_rows(relabelled.drop("churned"), scores.drop("churned"))


def validate_segments(result: pd.DataFrame, members: list[dict]) -> float:
    """Validate centroid distances and cluster assignments, and return the fraction of variance unexplained."""
    raw_spends = pd.DataFrame(
        members, columns=["customer_id", *SPEND_COLUMNS]
    ).set_index("customer_id")
    spends = raw_spends.astype(float).fillna(0).clip(0)
    spends = spends[spends.sum(axis=1) > 0]
    assert sorted(result.customer_id) == sorted(spends.index)
    profiles = spends.div(spends.sum(axis=1), axis=0).loc[result.customer_id].to_numpy()
    centroids = pd.DataFrame(profiles).groupby(result.segment).mean().to_numpy()
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert result.distance.to_numpy() == pytest.approx(
        distances[result.index, result.segment], abs=1e-9
    )
    assert np.mean(result.distance <= distances.min(axis=1) + 1e-9) >= 0.99
    return (
        np.square(result.distance).sum()
        / np.square(profiles - profiles.mean(axis=0)).sum()
    )


def test_segments_explain_variance_and_are_deterministic(spark, sample_folder):
    result = queries.member_spend_segments(spark, sample_folder)
    assert validate_segments(result.toPandas(), read_rows(MEMBERS, sample_folder)) < 0.6
    assert_same_rows(
        segments.member_spend_segments(
            MEMBERS.read(spark, sample_folder).repartition(3)
        ),
        result,
    )


def test_segments_converge_with_too_few_seed_candidates(
    spark, awkward_folder, monkeypatch
):
    monkeypatch.setattr(segments, "SEED_DRAWS", 1)
    result = queries.member_spend_segments(spark, awkward_folder).toPandas()
    validate_segments(result, read_rows(MEMBERS, awkward_folder))
    assert set(result.segment) == set(range(5))


@pytest.mark.parametrize("rare_profiles", [1, 4])
def test_centroid_seeding_finds_rare_profiles_without_fallback(
    spark, monkeypatch, rare_profiles
):
    monkeypatch.setattr(
        segments, "_topped_up", lambda profiles, centroids, count: centroids
    )
    common = [
        {"customer_id": f"M-{n}", "spend_bakery": n * 0.1, "spend_apparel": n * 0.2}
        for n in range(1, 30_000)
    ]
    rare = [{"customer_id": name, name: 1.0} for name in SPEND_COLUMNS[:rare_profiles]]
    result = segments.member_spend_segments(
        make_dataframe(spark, MEMBERS, common + rare)
    ).toPandas()
    assert validate_segments(result, common + rare) == pytest.approx(0)
    assert set(result.segment) == set(range(rare_profiles + 1))


def test_no_segments_without_spending_members(spark, empty_folder):
    assert queries.member_spend_segments(spark, empty_folder).isEmpty()


def test_every_series_gets_three_finite_forecasts(spark, folder):
    result = queries.revenue_forecast(spark, folder).collect()
    expected_sql = """
        WITH cells AS (
            SELECT store_id, category, month, sum(revenue::DECIMAL(18, 2))::DOUBLE AS revenue FROM store_sales_monthly
            WHERE category IS NOT NULL AND revenue IS NOT NULL GROUP BY ALL
        ), series AS (
            SELECT store_id, category, unnest(['2025-11-01', '2025-12-01', '2026-01-01'])::DATE AS month,
                   avg(revenue) AS baseline
            FROM cells WHERE cells.month < '2025-11-01' GROUP BY store_id, category
        )
        SELECT store_id, category, month, revenue, baseline
        FROM series LEFT JOIN cells USING (store_id, category, month)
    """
    assert_same_rows(
        [row[:-1] for row in result], run_sql(expected_sql, folder).fetchall()
    )
    assert all(0 <= row.forecast_revenue < float("inf") for row in result)


def test_forecast_halves_mean_baseline_error(spark, sample_folder):
    result = queries.revenue_forecast(spark, sample_folder).toPandas()
    forecast_error, baseline_error = (
        (result[name] - result.actual_revenue).abs().sum()
        for name in ("forecast_revenue", "baseline_revenue")
    )
    assert forecast_error < 0.5 * baseline_error


def test_future_data_does_not_leak_into_forecast(spark, sample_folder):
    sales = SALES.read(spark, sample_folder)
    with_future_data = forecast.revenue_forecast(sales, NOVEMBER)
    without_future_data = forecast.revenue_forecast(
        sales.where(F.col("month") < NOVEMBER), NOVEMBER
    )
    assert_same_rows(
        with_future_data.drop("actual_revenue"),
        without_future_data.drop("actual_revenue"),
    )


def assert_multiplicative_fit_matches_marginals(fit: pd.DataFrame) -> None:
    for dimension in factor_fit.MARGINS:
        sums = fit.groupby(dimension)[["revenue", "fitted_revenue"]].sum()
        assert sums.fitted_revenue.to_numpy() == pytest.approx(
            sums.revenue.to_numpy(), rel=1e-7
        )
    design_matrix = pd.get_dummies(fit[list(factor_fit.MARGINS)].astype(str)).to_numpy(
        float
    )
    log_fitted = np.log(fit.fitted_revenue.to_numpy())
    assert design_matrix @ np.linalg.lstsq(design_matrix, log_fitted, rcond=None)[
        0
    ] == pytest.approx(log_fitted, abs=1e-8)
    assert fit.performance_ratio.to_numpy() == pytest.approx(
        (fit.revenue / fit.fitted_revenue).to_numpy()
    )


def test_factor_fit_matches_observed_marginals(spark, folder):
    fit = queries.revenue_factor_fit(spark, folder)
    revenue_sql = """
        SELECT store_id, month, category, sum(revenue) FROM store_sales_monthly
        WHERE category IS NOT NULL AND revenue > 0 GROUP BY ALL
    """
    assert_same_rows(
        fit.drop("fitted_revenue", "performance_ratio"),
        run_sql(revenue_sql, folder).fetchall(),
    )
    assert_multiplicative_fit_matches_marginals(fit.toPandas())


@pytest.mark.parametrize(
    "categories",
    [["Bakery", "Beverages"], [f"kind {n**3}" for n in range(600)]],
    ids=len,
)
def test_factor_fit_converges_with_minimal_store_overlap(spark, categories):
    """Adjacent stores overlap by one month, revenue spans six orders of magnitude, and one store is disconnected."""
    staggered_sales = [
        (
            store,
            month_start(NOVEMBER, store + offset),
            name,
            10.0 ** (store % 7) * (1 + 5 * offset + len(name) * store),
        )
        for store in range(16)
        for offset in (0, 1)
        for name in categories
    ]
    sales = make_dataframe(
        spark, SALES, [*staggered_sales, (99, date(2020, 1, 1), "Optical", 0.01)]
    )
    assert_multiplicative_fit_matches_marginals(
        factor_fit.revenue_factor_fit(sales).toPandas()
    )
