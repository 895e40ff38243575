WITH yearly AS (
    SELECT sum(revenue::DECIMAL(18, 2)) FILTER (year(month) = 2024)::DOUBLE AS earlier,
           sum(revenue::DECIMAL(18, 2)) FILTER (year(month) = 2025)::DOUBLE AS later
    FROM store_sales_monthly
), members AS (
    SELECT membership_tier, lifetime_spend::DECIMAL(18, 2) AS spend, DATE '2026-01-31' - last_visit_date AS away
    FROM customer_golden_view
), amounts AS (
    SELECT 'Total Revenue' AS label, sum(revenue::DECIMAL(18, 2))::DOUBLE AS value, '$%.1fM' AS form, 1e6 AS unit
    FROM store_sales_monthly
    UNION ALL SELECT 'YoY Growth', 100 * (later - earlier) / nullif(earlier, 0), '%+.1f%%', 1 FROM yearly
    UNION ALL SELECT 'Avg Lifetime Value', avg(spend), '$%.1fK', 1e3 FROM members
    UNION ALL SELECT 'Inner Circle Revenue %',
                     100 * sum(spend) FILTER (membership_tier = 'Inner Circle')::DOUBLE / nullif(sum(spend), 0),
                     '%.1f%%', 1 FROM members
), counts AS (
    SELECT 'Total Customers' AS label, count(*) AS value FROM members
    UNION ALL SELECT 'Active Customers (30d)', count(*) FROM members WHERE away <= 30
    UNION ALL SELECT 'At-Risk Customers', count(*) FROM members WHERE away > 90
)
SELECT label, value, printf(form, round(value / unit, 1)) AS display FROM amounts
UNION ALL SELECT label, value, format('{:,}', value) FROM counts
