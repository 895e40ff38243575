SELECT event_id, request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY fired_at, event_id))::INT AS position,
       if(is_before, 'pre_tool_use', 'post_tool_use') AS event,
       coalesce(tool_name, 'unknown') AS tool,
       CASE WHEN is_before THEN coalesce(tool_input, '{}') END AS tool_input,
       CASE WHEN is_before THEN NULL WHEN length(tool_result) > 100 THEN left(tool_result, 100) || '...'
            ELSE coalesce(tool_result, '') END AS result_preview
FROM (SELECT DISTINCT *, hook_event_name = 'PreToolUse' AS is_before FROM tool_hook_events)
WHERE hook_event_name IN ('PreToolUse', 'PostToolUse')
