WITH cells AS (
    SELECT region, year(month) || '-Q' || quarter(month) AS quarter, category,
           sum(revenue::DECIMAL(18, 2)) AS amount, count(DISTINCT store_id) AS stores
    FROM store_sales_monthly LEFT JOIN stores USING (store_id)
    GROUP BY 1, 2, 3
)
SELECT region, quarter, category, amount::DOUBLE AS revenue, stores,
       100 * amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY region, quarter), 0) AS share_pct
FROM cells
