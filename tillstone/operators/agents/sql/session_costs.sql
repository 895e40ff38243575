WITH results AS (
    SELECT * FROM agent_messages
    WHERE message_type = 'ResultMessage'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY seq DESC) = 1
)
SELECT session_id, count(*) AS requests, count(seq) AS completed,
       coalesce(sum(total_cost_usd), 0) AS total_cost_usd,
       coalesce(sum(duration_ms), 0)::BIGINT AS total_duration_ms,
       avg(duration_ms) AS avg_duration_ms,
       count(*) FILTER (failure IS NOT NULL OR is_error) AS errors,
       errors / requests::DOUBLE AS error_rate
FROM agent_requests LEFT JOIN results USING (request_id)
GROUP BY session_id
