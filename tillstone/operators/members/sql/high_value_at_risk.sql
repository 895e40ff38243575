SELECT (row_number() OVER (ORDER BY lifetime_spend DESC, customer_id))::INT AS position,
       customer_id, first_name, last_name, membership_tier, lifetime_spend, last_visit_date,
       (DATE '2026-01-31' - last_visit_date)::INT AS days_since_visit
FROM customer_golden_view
WHERE days_since_visit > 60 AND lifetime_spend > 30000
QUALIFY position <= 20
