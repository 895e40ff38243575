WITH bought AS (
    SELECT customer_id, coalesce(sum(amount::DECIMAL(18, 2)), 0) AS spent, count(DISTINCT receipt_id) AS receipts,
           max(sold_at)::DATE AS last_day
    FROM (SELECT DISTINCT * FROM receipt_lines)
    GROUP BY customer_id
), updated AS (
    SELECT *, (coalesce(lifetime_spend, 0)::DECIMAL(18, 2) + spent)::DOUBLE AS spend,
           coalesce(total_visits, 0) + receipts AS visits
    FROM customer_golden_view LEFT JOIN bought USING (customer_id)
)
SELECT customer_id, coalesce(spend, lifetime_spend) AS lifetime_spend, coalesce(visits, total_visits) AS total_visits,
       coalesce(spend / greatest(visits, 1), avg_basket_size) AS avg_basket_size,
       greatest(last_visit_date, last_day) AS last_visit_date, coalesce(receipts, 0) AS new_visits
FROM updated
