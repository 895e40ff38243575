WITH sales AS (
    SELECT year(month) AS year_num, revenue::DECIMAL(18, 2) AS revenue FROM store_sales_monthly
)
SELECT (SELECT sum(revenue) FROM sales)::DOUBLE AS total_revenue,
       (SELECT sum(revenue) FROM sales WHERE year_num = 2025)::DOUBLE AS revenue_2025,
       (SELECT sum(revenue) FROM sales WHERE year_num = 2024)::DOUBLE AS revenue_2024,
       count(*) AS total_customers,
       avg(lifetime_spend) AS avg_ltv,
       100 * sum(lifetime_spend::DECIMAL(18, 2)) FILTER (membership_tier = 'Inner Circle')::DOUBLE
           / nullif(sum(lifetime_spend::DECIMAL(18, 2)), 0) AS inner_circle_revenue_pct,
       count(*) FILTER (DATE '2026-01-31' - last_visit_date <= 30) AS active_customers,
       count(*) FILTER (DATE '2026-01-31' - last_visit_date > 90) AS at_risk_customers
FROM customer_golden_view
