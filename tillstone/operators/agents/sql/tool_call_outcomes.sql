WITH earliest AS (
    SELECT * FROM tool_hook_events
    WHERE tool_use_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id, tool_use_id, hook_event_name ORDER BY fired_at, event_id) = 1
), paired AS (
    SELECT request_id, coalesce(pre.tool_name, post.tool_name, 'unknown') AS tool,
           epoch_us(pre.fired_at) AS started, epoch_us(post.fired_at) AS ended
    FROM (FROM earliest WHERE hook_event_name = 'PreToolUse') pre
    FULL JOIN (FROM earliest WHERE hook_event_name = 'PostToolUse') post USING (request_id, tool_use_id)
)
SELECT model, tool, count(*) AS calls, count(ended - started) AS finished,
       count(*) FILTER (ended IS NULL) AS unfinished, count(*) FILTER (started IS NULL) AS unannounced,
       avg(ended - started) / 1000 AS avg_ms, max(ended - started) / 1000::DOUBLE AS max_ms
FROM paired LEFT JOIN agent_requests USING (request_id)
GROUP BY model, tool
