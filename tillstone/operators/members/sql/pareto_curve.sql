WITH ranked AS (
    SELECT customer_id, row_number() OVER by_spend AS spend_rank, count(*) OVER () AS n,
           (sum(lifetime_spend::DECIMAL(18, 2)) OVER by_spend)::DOUBLE AS cumulative_spend,
           (sum(lifetime_spend::DECIMAL(18, 2)) OVER ())::DOUBLE AS all_spend
    FROM customer_golden_view
    WHERE lifetime_spend IS NOT NULL
    WINDOW by_spend AS (ORDER BY lifetime_spend DESC, customer_id)
)
SELECT customer_id, spend_rank, 100 * spend_rank / n::DOUBLE AS customers_pct, cumulative_spend,
       100 * cumulative_spend / nullif(all_spend, 0) AS cumulative_pct,
       spend_rank - 1 IN (n // 20, n // 10, n // 5) AS is_key_point
FROM ranked
