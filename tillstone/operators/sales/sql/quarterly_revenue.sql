SELECT year(month) || '-Q' || quarter(month) AS quarter,
       sum(revenue::DECIMAL(18, 2))::DOUBLE AS quarterly_revenue,
       sum(transaction_count)::BIGINT AS quarterly_transactions
FROM store_sales_monthly
GROUP BY 1
