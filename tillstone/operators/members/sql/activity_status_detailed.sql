SELECT CASE WHEN away <= 30 THEN 'Active (0-30 days)' WHEN away <= 60 THEN 'Recent (31-60 days)'
            WHEN away <= 90 THEN 'At Risk (61-90 days)' WHEN away <= 180 THEN 'Churning (91-180 days)'
            ELSE 'Churned (180+ days)' END AS activity_status,
       min(away)::INT AS min_days,
       count(*) AS customers,
       100 * count(*) / (sum(count(*)) OVER ())::DOUBLE AS pct,
       avg(lifetime_spend) AS avg_ltv,
       sum(lifetime_spend::DECIMAL(18, 2))::DOUBLE AS total_at_risk_value
FROM (SELECT *, DATE '2026-01-31' - last_visit_date AS away FROM customer_golden_view)
GROUP BY 1
