WITH hooks AS (SELECT DISTINCT * FROM tool_hook_events)
SELECT pre.event_id AS pre_event_id, post.event_id AS post_event_id, request_id,
       coalesce(pre.tool_name, 'unknown') AS tool,
       (epoch_us(post.fired_at) - epoch_us(pre.fired_at)) // 1000 AS elapsed_ms,
       if(length(post.tool_result) > 80, left(post.tool_result, 80) || '...', coalesce(post.tool_result, ''))
           AS result_preview
FROM hooks pre JOIN hooks post USING (request_id, tool_use_id)
WHERE pre.hook_event_name = 'PreToolUse' AND post.hook_event_name = 'PostToolUse'
  AND post.fired_at BETWEEN pre.fired_at AND pre.fired_at + INTERVAL 10 MINUTE
