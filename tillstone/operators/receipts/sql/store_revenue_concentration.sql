WITH spends AS (
    SELECT store_id, customer_id, sum(amount::DECIMAL(18, 2)) AS spend
    FROM (SELECT DISTINCT * FROM receipt_lines)
    WHERE customer_id IS NOT NULL
    GROUP BY 1, 2
    HAVING spend > 0
), ranked AS (
    SELECT *, row_number() OVER by_spend AS place, sum(spend) OVER by_spend AS so_far,
           count(*) OVER (PARTITION BY store_id) AS n, sum(spend) OVER (PARTITION BY store_id) AS all_spend
    FROM spends
    WINDOW by_spend AS (PARTITION BY store_id ORDER BY spend DESC, customer_id)
)
SELECT store_id, count(*) AS customers, sum(spend)::DOUBLE AS revenue,
       100 * max(spend)::DOUBLE / revenue AS top_customer_pct,
       100 * coalesce(sum(spend) FILTER (place <= n // 5), 0)::DOUBLE / revenue AS top_20_pct,
       min(place) FILTER (so_far >= 0.8 * all_spend) AS customers_for_80_pct
FROM ranked
GROUP BY store_id
