SELECT (row_number() OVER (ORDER BY lifetime_spend DESC NULLS LAST, customer_id))::INT AS position,
       customer_id, first_name, last_name, membership_tier, home_club_id, lifetime_spend, total_visits, avg_basket_size
FROM customer_golden_view
QUALIFY position <= 20
