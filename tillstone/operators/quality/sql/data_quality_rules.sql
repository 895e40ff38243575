WITH sales AS (
    SELECT count(*) AS checked_rows,
           count(*) FILTER (category IS NULL) AS sales_null_category,
           count(*) FILTER (revenue IS NULL OR transaction_count IS NULL OR units_sold IS NULL) AS sales_null_measure,
           count(*) FILTER (revenue < 0 OR transaction_count < 0 OR units_sold < 0) AS sales_negative_measure,
           count(*) FILTER (same_key > 1) AS sales_repeated_key,
           count(*) FILTER (store_id NOT IN (SELECT store_id FROM stores)) AS sales_unknown_store
    FROM (SELECT *, count(*) OVER (PARTITION BY store_id, month, category) AS same_key FROM store_sales_monthly)
), members AS (
    SELECT count(*) AS checked_rows,
           count(*) FILTER (home_club_id IS NULL OR membership_tier IS NULL OR member_since IS NULL
                            OR lifetime_spend IS NULL OR total_visits IS NULL OR last_visit_date IS NULL)
               AS member_null_field,
           count(home_club_id) FILTER (home_club_id NOT IN (SELECT store_id FROM stores)) AS member_unknown_store,
           count(*) FILTER (membership_tier NOT IN ('Inner Circle', 'Club', 'Business')) AS member_unknown_tier,
           count(*) FILTER (lifetime_spend < 0) AS member_negative_spend,
           count(*) FILTER (total_visits < 1) AS member_no_visits,
           count(*) FILTER (last_visit_date < member_since OR last_visit_date > DATE '2026-01-31')
               AS member_bad_last_visit
    FROM customer_golden_view
)
SELECT rule, checked_rows, failed_rows, failed_rows = 0 AS passed
FROM (
    FROM (UNPIVOT sales ON COLUMNS('^sales_') INTO NAME rule VALUE failed_rows)
    UNION ALL
    FROM (UNPIVOT members ON COLUMNS('^member_') INTO NAME rule VALUE failed_rows)
)
