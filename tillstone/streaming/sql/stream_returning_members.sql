SELECT customer_id, min(sold_at)::DATE AS returned_on,
       first(store_id ORDER BY sold_at, receipt_id, line_no) AS store_id,
       (returned_on - last_visit_date)::INT AS days_away,
       count(DISTINCT receipt_id) AS visits,
       coalesce(sum(amount::DECIMAL(18, 2)), 0)::DOUBLE AS spend,
       coalesce(lifetime_spend > 30000, false) AS high_value
FROM (SELECT DISTINCT * FROM receipt_lines) JOIN customer_golden_view USING (customer_id)
WHERE DATE '2026-01-31' - last_visit_date > 60
GROUP BY customer_id, last_visit_date, lifetime_spend
