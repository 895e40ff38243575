WITH months AS (
    SELECT month, sum(revenue::DECIMAL(18, 2)) AS revenue FROM store_sales_monthly GROUP BY month
)
SELECT month(month)::INT AS month_num,
       avg(revenue)::DOUBLE AS avg_revenue,
       100 * avg(revenue)::DOUBLE / nullif((SELECT avg(revenue)::DOUBLE FROM months), 0) AS seasonality_index
FROM months
GROUP BY 1
