WITH sales AS (
    SELECT store_id, month, category, revenue::DECIMAL(18, 2) AS revenue FROM store_sales_monthly WHERE revenue NOTNULL
), months AS (
    SELECT month, sum(revenue) AS revenue FROM sales GROUP BY month
), seasons AS (
    SELECT strftime(month, '%b') AS name,
           100 * avg(revenue)::DOUBLE / nullif((SELECT avg(revenue) FROM months), 0) AS index
    FROM months GROUP BY 1
), members AS (
    SELECT membership_tier, lifetime_spend::DECIMAL(18, 2) AS spend, DATE '2026-01-31' - last_visit_date AS away,
           row_number() OVER (ORDER BY lifetime_spend DESC NULLS LAST) AS place, count(lifetime_spend) OVER () AS n
    FROM customer_golden_view
)
SELECT 'monthly' AS chart, strftime(month, '%Y-%m') AS label, revenue::DOUBLE / 1e6 AS value,
       CASE WHEN month(month) = 12 OR value > 115 THEN 'peak' END AS flag
FROM months
UNION ALL SELECT 'category', category, sum(revenue)::DOUBLE / 1e6, NULL FROM sales WHERE category NOTNULL GROUP BY 2
UNION ALL SELECT 'store', store_id::VARCHAR, sum(revenue)::DOUBLE / 1e6,
                 CASE WHEN sum(revenue) * count(*) OVER () > sum(sum(revenue)) OVER () THEN 'above' END
          FROM sales GROUP BY 2
UNION ALL SELECT 'seasonality', name, index, CASE WHEN index < 85 THEN 'low' WHEN index > 115 THEN 'high' END
          FROM seasons
UNION ALL SELECT 'tier_members', membership_tier, count(*), NULL FROM members WHERE membership_tier NOTNULL GROUP BY 2
UNION ALL SELECT 'tier_spend', membership_tier, sum(spend)::DOUBLE / 1e6, NULL
          FROM members WHERE membership_tier NOTNULL GROUP BY 2
UNION ALL SELECT 'activity', CASE WHEN away <= 30 THEN 'Active (0-30d)' WHEN away <= 60 THEN 'Recent (31-60d)'
                                  WHEN away <= 90 THEN 'At Risk (61-90d)' ELSE 'Churning (90+d)' END, count(*), NULL
          FROM members GROUP BY 2
UNION ALL SELECT 'pareto', x::VARCHAR,
                 100 * (SELECT sum(spend) FROM members WHERE place <= n * x // 100 + 1)::DOUBLE
                     / nullif((SELECT sum(spend) FROM members), 0), NULL
          FROM (SELECT unnest([5, 10, 20]) AS x)
