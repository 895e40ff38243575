WITH sales AS (
    SELECT store_id, month, category, revenue::DECIMAL(18, 2) AS revenue FROM store_sales_monthly
), members AS (
    SELECT *, lifetime_spend::DECIMAL(18, 2) AS spend, DATE '2026-01-31' - last_visit_date AS away
    FROM customer_golden_view
), league AS (
    SELECT store_id::VARCHAR AS label, sum(revenue)::DOUBLE AS value, count(*) OVER () AS n,
           row_number() OVER (ORDER BY sum(revenue) DESC NULLS LAST, store_id) AS place
    FROM sales GROUP BY store_id
), months AS (
    SELECT month, sum(revenue) AS revenue FROM sales GROUP BY month
), entries AS (
    SELECT 'top_stores' AS section, place, label, value FROM league WHERE place <= 5
    UNION ALL SELECT 'bottom_stores', place, label, value FROM league WHERE place > n - 5
    UNION ALL SELECT 'categories', 0, category, sum(revenue) FROM sales GROUP BY category
    UNION ALL SELECT 'customer_tiers', 0, membership_tier, 100 * sum(spend)::DOUBLE / nullif(sum(sum(spend)) OVER (), 0)
              FROM members GROUP BY membership_tier
    UNION ALL SELECT 'high_value_at_risk', 0, customer_id, lifetime_spend FROM members WHERE away > 60 AND spend > 30000
    UNION ALL SELECT 'customer_activity', band, ['1-Active (0-30 days)', '2-Recent (31-60 days)',
                                                 '3-At Risk (61-90 days)', '4-Churning (90+ days)'][band], count(*)
              FROM (SELECT CASE WHEN away <= 30 THEN 1 WHEN away <= 60 THEN 2 WHEN away <= 90 THEN 3 ELSE 4 END AS band
                    FROM members) GROUP BY band
    UNION ALL SELECT 'seasonality', month(month), month(month)::VARCHAR,
                     100 * avg(revenue)::DOUBLE / nullif((SELECT avg(revenue) FROM months), 0)
              FROM months GROUP BY month(month)
)
SELECT section,
       (row_number() OVER (PARTITION BY section ORDER BY place, value DESC NULLS LAST, label NULLS LAST))::INT
           AS position,
       label, value
FROM entries
QUALIFY section <> 'high_value_at_risk' OR position <= 10
