WITH cells AS (
    SELECT store_id, month, category, sum(revenue::DECIMAL(18, 2))::DOUBLE AS revenue
    FROM store_sales_monthly
    GROUP BY ALL
)
SELECT *,
       [0.85, 0.88, 0.95, 1.00, 1.05, 1.10, 1.15, 1.10, 1.00, 1.05, 1.25, 1.40][month(month)]::DOUBLE
       * CASE WHEN category = 'Gas Station' THEN if(month(month) IN (6, 7, 8), 1.15, 0.95)
              WHEN category IN ('Fresh Produce', 'Meat & Seafood') THEN if(month(month) IN (5, 6, 7, 8), 1.20, 0.90)
              WHEN category = 'Electronics' THEN if(month(month) IN (11, 12), 1.50, 0.85)
              WHEN category = 'Home & Garden' THEN if(month(month) IN (4, 5, 6), 1.30, 0.80)
              ELSE 1 END AS factor,
       revenue / factor AS adjusted_revenue
FROM cells
