SELECT store_id,
       sum(revenue::DECIMAL(18, 2))::DOUBLE AS total_revenue,
       sum(transaction_count)::BIGINT AS total_transactions,
       total_revenue / nullif(total_transactions, 0) AS avg_basket,
       sum(units_sold)::DOUBLE / nullif(total_transactions, 0) AS units_per_transaction,
       (rank() OVER (ORDER BY total_revenue DESC NULLS LAST))::INT AS revenue_rank
FROM store_sales_monthly
GROUP BY store_id
