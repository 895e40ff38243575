WITH lines AS (
    SELECT DISTINCT *, coalesce(amount, 0)::DECIMAL(18, 2) AS spent FROM receipt_lines
), sales AS (
    SELECT store_id, date_trunc('month', sold_at)::DATE AS month, category, greatest(sum(spent), 0) AS revenue
    FROM lines
    GROUP BY 1, 2, 3
), members AS (
    SELECT membership_tier, sum(spent) AS spend
    FROM lines JOIN customer_golden_view USING (customer_id)
    GROUP BY customer_id, membership_tier
)
SELECT 'sales' AS section, NULL::VARCHAR AS membership_tier, count(*) AS row_count, sum(revenue)::DOUBLE AS total,
       avg(revenue)::DOUBLE AS mean, min(month) AS min_month, max(month) AS max_month,
       count(DISTINCT store_id) AS stores, count(DISTINCT category) AS categories
FROM sales
UNION ALL
SELECT 'members', membership_tier, count(*), sum(spend), avg(spend), NULL, NULL, NULL, NULL FROM members GROUP BY 2
