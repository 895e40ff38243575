SELECT store_id, date_trunc('month', sold_at)::DATE AS month, category,
       greatest(sum(amount::DECIMAL(18, 2)), 0)::DOUBLE AS revenue,
       count(DISTINCT receipt_id) AS transaction_count,
       greatest(sum(quantity), 0)::BIGINT AS units_sold
FROM (SELECT DISTINCT * FROM receipt_lines)
GROUP BY 1, 2, 3
