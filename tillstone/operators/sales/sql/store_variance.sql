SELECT avg(revenue)::DOUBLE AS avg_store_revenue,
       stddev_samp(revenue) AS stddev_revenue,
       min(revenue)::DOUBLE AS min_revenue,
       max(revenue)::DOUBLE AS max_revenue,
       100 * (max_revenue - min_revenue) / nullif(avg_store_revenue, 0) AS revenue_spread_pct
FROM (SELECT sum(revenue::DECIMAL(18, 2)) AS revenue FROM store_sales_monthly GROUP BY store_id)
