WITH judged AS (
    SELECT *, coalesce(tool_name, 'unknown') AS tool,
           CASE WHEN tool IN ('MCPSearch', 'Read', 'Glob', 'Grep') THEN 'internal'
                WHEN tool = 'mcp__secure_tools__database_query' THEN 'low'
                WHEN tool = 'mcp__secure_tools__file_manager' THEN 'medium'
                WHEN tool = 'mcp__secure_tools__send_notification' THEN 'high' ELSE 'unknown' END AS risk_level,
           CASE WHEN risk_level IN ('internal', 'low') THEN true
                WHEN risk_level = 'high' THEN regexp_full_match(user_reply, '[[:space:]]*CONFIRM[[:space:]]*')
                ELSE regexp_full_match(user_reply, '[[:space:]]*[yY]([eE][sS])?[[:space:]]*') END AS allowed
    FROM tool_hook_events
    WHERE hook_event_name = 'PreToolUse'
), ran AS (
    SELECT request_id, tool_use_id, min(fired_at) AS ran_at
    FROM tool_hook_events
    WHERE hook_event_name = 'PostToolUse'
    GROUP BY request_id, tool_use_id
)
SELECT request_id, tool_use_id, tool,
       CASE risk_level WHEN 'medium' THEN 'User denied medium-risk tool'
                       WHEN 'high' THEN 'User did not confirm high-risk operation'
                       ELSE 'User denied unknown tool' END AS reason,
       fired_at AS refused_at, ran_at
FROM judged JOIN ran USING (request_id, tool_use_id)
     ANTI JOIN (FROM judged WHERE allowed) USING (request_id, tool_use_id)
QUALIFY row_number() OVER (PARTITION BY request_id, tool_use_id ORDER BY fired_at, event_id) = 1
