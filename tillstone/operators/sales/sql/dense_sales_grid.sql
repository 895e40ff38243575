WITH sales AS (
    SELECT * FROM store_sales_monthly WHERE category IS NOT NULL
), store_months AS (
    SELECT store_id,
           unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM sales))::DATE AS month
    FROM (SELECT store_id FROM stores UNION SELECT store_id FROM sales)
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT category) FROM sales)) AS category FROM store_months
)
SELECT store_id, month, category,
       coalesce(sum(revenue::DECIMAL(18, 2)), 0)::DOUBLE AS revenue,
       coalesce(sum(transaction_count), 0)::BIGINT AS transaction_count,
       coalesce(sum(units_sold), 0)::BIGINT AS units_sold,
       count(sales.store_id) AS source_rows
FROM grid LEFT JOIN sales USING (store_id, month, category)
GROUP BY store_id, month, category
