WITH ranked AS (
    SELECT row_number() OVER by_spend AS spend_rank,
           (sum(lifetime_spend::DECIMAL(18, 2)) OVER by_spend)::DOUBLE AS cumulative_spend,
           (sum(lifetime_spend::DECIMAL(18, 2)) OVER ())::DOUBLE AS all_spend
    FROM customer_golden_view
    WHERE lifetime_spend IS NOT NULL
    WINDOW by_spend AS (ORDER BY lifetime_spend DESC, customer_id)
), marks AS (
    SELECT unnest(range(1, 101))::INT AS customers_pct, count(*) AS n FROM ranked
)
SELECT customers_pct, spend_rank, cumulative_spend,
       100 * cumulative_spend / nullif(all_spend, 0) AS cumulative_pct,
       customers_pct IN (5, 10, 20) AS is_key_point
FROM marks JOIN ranked ON spend_rank = least(n, n * customers_pct // 100 + 1)
