WITH lapsing AS (
    SELECT *, (DATE '2026-01-31' - last_visit_date)::INT AS days_since_visit,
           [spend_grocery, spend_fresh_produce, spend_meat_seafood, spend_bakery, spend_frozen_foods, spend_beverages,
            spend_household, spend_electronics, spend_health_beauty, spend_home_garden, spend_apparel,
            spend_gas_station] AS spends
    FROM customer_golden_view
    WHERE days_since_visit > 60 AND lifetime_spend > 30000
)
SELECT store_id,
       (row_number() OVER (PARTITION BY store_id ORDER BY lifetime_spend DESC, customer_id))::INT AS position,
       store_name, customer_id, email, lifetime_spend, days_since_visit,
       CASE WHEN list_max(spends) IS NOT NULL THEN
           ['grocery', 'fresh_produce', 'meat_seafood', 'bakery', 'frozen_foods', 'beverages', 'household',
            'electronics', 'health_beauty', 'home_garden', 'apparel', 'gas_station'
           ][list_position(spends, list_max(spends))] END AS top_category
FROM lapsing JOIN stores ON store_id = home_club_id
QUALIFY position <= 10
