SELECT date_trunc('hour', emitted_at) AS hour_start, model, count(*) AS results, count(*) FILTER (is_error) AS errors,
       coalesce(sum(total_cost_usd), 0) AS cost_usd, coalesce(sum(duration_ms), 0)::BIGINT AS total_duration_ms
FROM (SELECT DISTINCT * FROM agent_messages) LEFT JOIN agent_requests USING (request_id)
WHERE message_type = 'ResultMessage'
GROUP BY 1, 2
