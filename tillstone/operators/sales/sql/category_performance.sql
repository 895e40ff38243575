SELECT category,
       sum(revenue::DECIMAL(18, 2))::DOUBLE AS total_revenue,
       100 * total_revenue / nullif(sum(sum(revenue::DECIMAL(18, 2))) OVER (), 0) AS revenue_share_pct,
       sum(transaction_count)::BIGINT AS transactions,
       total_revenue / nullif(transactions, 0) AS avg_transaction,
       sum(units_sold)::BIGINT AS units
FROM store_sales_monthly
GROUP BY category
