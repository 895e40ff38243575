SELECT column_name, value, count(*) AS row_count,
       100 * count(*) / (sum(count(*)) OVER (PARTITION BY column_name))::DOUBLE AS pct,
       count(value) OVER (PARTITION BY column_name) AS distinct_values
FROM (
    SELECT 'category' AS column_name, category AS value FROM store_sales_monthly
    UNION ALL SELECT 'store_id', store_id::VARCHAR FROM store_sales_monthly
    UNION ALL SELECT 'membership_tier', membership_tier FROM customer_golden_view
    UNION ALL SELECT 'home_club_id', home_club_id::VARCHAR FROM customer_golden_view
)
GROUP BY column_name, value
