WITH periods AS (
    SELECT category, month >= DATE '2025-05-01' AS is_later, sum(revenue::DECIMAL(18, 2))::DOUBLE AS revenue
    FROM store_sales_monthly
    GROUP BY 1, 2
)
SELECT category,
       earlier.revenue AS first_period_revenue,
       later.revenue AS second_period_revenue,
       100 * (later.revenue - earlier.revenue) / nullif(earlier.revenue, 0) AS growth_rate_pct
FROM periods earlier JOIN periods later USING (category)
WHERE later.is_later AND NOT earlier.is_later
