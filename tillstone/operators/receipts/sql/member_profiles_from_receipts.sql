SELECT customer_id, membership_tier,
       coalesce(sum(amount::DECIMAL(18, 2)), 0)::DOUBLE AS total_spend,
       count(DISTINCT receipt_id) AS total_visits,
       total_spend / count(DISTINCT receipt_id) AS avg_basket_size,
       min(sold_at)::DATE AS first_visit_date,
       max(sold_at)::DATE AS last_visit_date,
       (DATE '2026-07-31' - member_since) / 365::DOUBLE AS tenure_years
FROM (SELECT DISTINCT * FROM receipt_lines) JOIN customer_golden_view USING (customer_id)
GROUP BY customer_id, membership_tier, member_since
