WITH placed AS (
    SELECT lifetime_spend::DECIMAL(18, 2) AS spend, count(*) OVER () AS n,
           100 * row_number() OVER (ORDER BY lifetime_spend DESC NULLS LAST, customer_id) AS hundredfold
    FROM customer_golden_view
)
SELECT CASE WHEN hundredfold <= n THEN 'Top 1%' WHEN hundredfold <= 5 * n THEN 'Top 5%'
            WHEN hundredfold <= 10 * n THEN 'Top 10%' WHEN hundredfold <= 20 * n THEN 'Top 20%'
            ELSE 'Bottom 80%' END AS segment,
       count(*) AS customers,
       sum(spend)::DOUBLE AS segment_spend,
       100 * segment_spend / nullif(sum(sum(spend)) OVER (), 0) AS pct_of_total
FROM placed
GROUP BY 1
