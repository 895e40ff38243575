WITH clubs AS (
    SELECT home_club_id AS store_id, count(*) AS customer_count, avg(lifetime_spend) AS avg_customer_ltv,
           sum(lifetime_spend::DECIMAL(18, 2))::DOUBLE AS total_customer_value
    FROM customer_golden_view
    GROUP BY home_club_id
)
SELECT (row_number() OVER (ORDER BY total_customer_value DESC NULLS LAST, store_id NULLS LAST))::INT AS position, *
FROM clubs
QUALIFY position <= 10
