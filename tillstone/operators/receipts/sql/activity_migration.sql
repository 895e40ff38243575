WITH absences AS (
    SELECT lifetime_spend,
           DATE '2026-01-31' - last_visit_date AS at_report,
           DATE '2026-07-31' - greatest(last_visit_date, (
               SELECT max(sold_at::DATE) FROM receipt_lines line
               WHERE line.customer_id = member.customer_id AND sold_at::DATE <= DATE '2026-07-31'
           )) AS at_review
    FROM customer_golden_view member
), moves AS (
    SELECT CASE WHEN at_report <= 30 THEN 'Active' WHEN at_report <= 60 THEN 'Recent'
                WHEN at_report <= 90 THEN 'At Risk' ELSE 'Churning' END AS from_status,
           CASE WHEN at_review <= 30 THEN 'Active' WHEN at_review <= 60 THEN 'Recent'
                WHEN at_review <= 90 THEN 'At Risk' ELSE 'Churning' END AS to_status,
           count(*) AS customers,
           coalesce(sum(lifetime_spend::DECIMAL(18, 2)), 0)::DOUBLE AS lifetime_spend
    FROM absences
    GROUP BY 1, 2
)
SELECT *, 100 * customers / (sum(customers) OVER (PARTITION BY from_status))::DOUBLE AS pct_of_from FROM moves
