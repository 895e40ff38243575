WITH sales AS (
    SELECT month, category, revenue::DECIMAL(18, 2) AS revenue FROM store_sales_monthly WHERE revenue IS NOT NULL
), changes AS (
    SELECT 'yoy' AS chart, strftime(month, '%b') AS label,
           sum(revenue) FILTER (year(month) = 2024)::DOUBLE AS earlier,
           sum(revenue) FILTER (year(month) = 2025)::DOUBLE AS later
    FROM sales GROUP BY 2
    UNION ALL
    SELECT 'growth', category, sum(revenue) FILTER (month < '2025-05-01'), sum(revenue) FILTER (month >= '2025-05-01')
    FROM sales WHERE category IS NOT NULL GROUP BY 2
)
SELECT chart, label, 100 * (later - earlier) / nullif(earlier, 0) AS value,
       CASE chart WHEN 'yoy' THEN later / 1e6 END AS second_value, coalesce(value > 0, false) AS highlight
FROM changes WHERE earlier IS NOT NULL AND later IS NOT NULL
UNION ALL
SELECT 'quarterly', year(month) || '-Q' || quarter(month), sum(revenue)::DOUBLE / 1e6, NULL, max(quarter(month)) = 4
FROM sales GROUP BY 2
UNION ALL
SELECT 'tenure',
       CASE WHEN tenure < 365 THEN '< 1 yr' WHEN tenure < 1095 THEN '1-3 yrs' WHEN tenure < 1825 THEN '3-5 yrs'
            WHEN tenure < 3650 THEN '5-10 yrs' ELSE '10+ yrs' END,
       count(*), avg(lifetime_spend) / 1e3, false
FROM (SELECT *, DATE '2026-01-31' - member_since AS tenure FROM customer_golden_view) GROUP BY 2
