SELECT month,
       sum(revenue::DECIMAL(18, 2))::DOUBLE AS monthly_revenue,
       sum(transaction_count)::BIGINT AS monthly_transactions,
       monthly_revenue / nullif(monthly_transactions, 0) AS avg_basket
FROM store_sales_monthly
GROUP BY month
