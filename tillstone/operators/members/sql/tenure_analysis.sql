WITH banded AS (
    SELECT *, DATE '2026-01-31' - member_since AS tenure,
           CASE WHEN tenure < 365 THEN 1 WHEN tenure < 1095 THEN 2 WHEN tenure < 1825 THEN 3
                WHEN tenure < 3650 THEN 4 ELSE 5 END AS bucket_order
    FROM customer_golden_view
)
SELECT ['< 1 year', '1-3 years', '3-5 years', '5-10 years', '10+ years'][bucket_order] AS tenure_bucket,
       bucket_order, count(*) AS customers, avg(lifetime_spend) AS avg_ltv, avg(total_visits) AS avg_visits
FROM banded
GROUP BY bucket_order
