SELECT customer_id, store_id AS home_store_id, count(DISTINCT receipt_id) AS home_visits,
       count(*) OVER (PARTITION BY customer_id) AS stores_visited,
       home_club_id, home_club_id IS DISTINCT FROM store_id AS differs
FROM receipt_lines JOIN customer_golden_view USING (customer_id)
GROUP BY customer_id, store_id, home_club_id
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY home_visits DESC, store_id) = 1
