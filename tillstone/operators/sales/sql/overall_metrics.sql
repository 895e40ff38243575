SELECT sum(revenue::DECIMAL(18, 2))::DOUBLE AS total_revenue,
       sum(transaction_count)::BIGINT AS total_transactions,
       sum(units_sold)::BIGINT AS total_units,
       total_revenue / nullif(total_transactions, 0) AS avg_transaction_value,
       count(DISTINCT store_id) AS num_stores,
       count(DISTINCT month) AS num_months,
       min(month) AS start_date,
       max(month) AS end_date
FROM store_sales_monthly
