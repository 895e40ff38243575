SELECT CASE WHEN away <= 30 THEN '1-Active (0-30 days)' WHEN away <= 60 THEN '2-Recent (31-60 days)'
            WHEN away <= 90 THEN '3-At Risk (61-90 days)' ELSE '4-Churning (90+ days)' END AS activity_status,
       count(*) AS customers,
       100 * count(*) / (sum(count(*)) OVER ())::DOUBLE AS pct,
       avg(lifetime_spend) AS avg_ltv,
       sum(lifetime_spend::DECIMAL(18, 2))::DOUBLE AS total_value_at_risk
FROM (SELECT *, DATE '2026-01-31' - last_visit_date AS away FROM customer_golden_view)
GROUP BY 1
