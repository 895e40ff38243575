WITH months AS (
    SELECT year(month) AS year_num, month(month)::INT AS month_num, sum(revenue::DECIMAL(18, 2))::DOUBLE AS revenue
    FROM store_sales_monthly
    GROUP BY 1, 2
)
SELECT month_num,
       earlier.revenue AS revenue_2024,
       later.revenue AS revenue_2025,
       100 * (later.revenue - earlier.revenue) / nullif(earlier.revenue, 0) AS yoy_growth_pct
FROM months earlier JOIN months later USING (month_num)
WHERE earlier.year_num = 2024 AND later.year_num = 2025
