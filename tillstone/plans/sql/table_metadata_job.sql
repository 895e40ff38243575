SELECT *
FROM (
    SELECT count(*) AS sales_rows, min(month) AS min_month, max(month) AS max_month,
           count(DISTINCT store_id) AS num_stores, count(DISTINCT category) AS num_categories,
           sum(revenue::DECIMAL(18, 2))::DOUBLE AS total_revenue, sum(transaction_count)::BIGINT AS total_transactions
    FROM store_sales_monthly
) POSITIONAL JOIN (
    SELECT count(*) AS total_customers, count(DISTINCT home_club_id) AS num_home_clubs,
           count(DISTINCT membership_tier) AS num_tiers, avg(lifetime_spend) AS avg_lifetime_spend,
           min(member_since) AS earliest_member, max(last_visit_date) AS latest_visit
    FROM customer_golden_view
)
