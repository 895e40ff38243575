WITH totals AS (
    SELECT store_id,
           sum(revenue::DECIMAL(18, 2))::DOUBLE AS total_revenue,
           sum(transaction_count)::BIGINT AS total_transactions,
           total_revenue / nullif(total_transactions, 0) AS avg_basket,
           sum(units_sold)::DOUBLE / nullif(total_transactions, 0) AS units_per_transaction
    FROM store_sales_monthly
    GROUP BY store_id
    HAVING count(revenue) > 0
), sides AS (
    SELECT 'top' AS side, (row_number() OVER (ORDER BY total_revenue DESC, store_id))::INT AS position, * FROM totals
    UNION ALL
    SELECT 'bottom', (row_number() OVER (ORDER BY total_revenue, store_id))::INT, * FROM totals
)
SELECT * FROM sides WHERE position <= CASE side WHEN 'top' THEN 10 ELSE 5 END
