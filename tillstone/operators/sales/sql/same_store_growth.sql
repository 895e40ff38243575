WITH traded AS (
    SELECT store_id, category, year(month) AS year_num, month(month) AS month_num,
           sum(revenue::DECIMAL(18, 2)) AS amount
    FROM store_sales_monthly
    GROUP BY ALL
    HAVING amount > 0
)
SELECT store_id, category,
       count(*)::INT AS comparable_months,
       sum(earlier.amount)::DOUBLE AS revenue_2024,
       sum(later.amount)::DOUBLE AS revenue_2025,
       100 * (revenue_2025 - revenue_2024) / revenue_2024 AS growth_pct
FROM traded earlier JOIN traded later USING (store_id, category, month_num)
WHERE earlier.year_num = 2024 AND later.year_num = 2025
GROUP BY store_id, category
