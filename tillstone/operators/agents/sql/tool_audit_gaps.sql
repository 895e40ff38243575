WITH asks AS (
    SELECT request_id, block.tool_use_id, seq, block.tool_name, block.tool_input
    FROM (SELECT request_id, seq, unnest(content) AS block, generate_subscripts(content, 1) AS place
          FROM agent_messages WHERE message_type = 'AssistantMessage')
    WHERE block.block_type = 'ToolUseBlock' AND block.tool_use_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id, block.tool_use_id ORDER BY seq, place) = 1
), checks AS (
    SELECT * FROM tool_hook_events WHERE hook_event_name = 'PreToolUse' AND tool_use_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id, tool_use_id ORDER BY fired_at, event_id) = 1
), results AS (
    SELECT DISTINCT request_id, tool_use_id, true AS seen FROM tool_hook_events WHERE hook_event_name = 'PostToolUse'
)
SELECT request_id, tool_use_id,
       CASE WHEN event_id IS NULL THEN 'not_checked'
            WHEN seq IS NULL THEN 'not_asked'
            WHEN asks.tool_name IS DISTINCT FROM checks.tool_name THEN 'tool_differs'
            WHEN asks.tool_input IS DISTINCT FROM checks.tool_input THEN 'input_differs' END AS finding,
       seq, event_id, coalesce(asks.tool_name, checks.tool_name, 'unknown') AS tool, seen IS TRUE AS ran
FROM asks FULL JOIN checks USING (request_id, tool_use_id) LEFT JOIN results USING (request_id, tool_use_id)
WHERE finding IS NOT NULL
