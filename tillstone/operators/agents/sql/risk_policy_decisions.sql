WITH judged AS (
    SELECT DISTINCT event_id, coalesce(tool_name, 'unknown') AS tool,
           CASE WHEN tool IN ('MCPSearch', 'Read', 'Glob', 'Grep') THEN 'internal'
                WHEN tool = 'mcp__secure_tools__database_query' THEN 'low'
                WHEN tool = 'mcp__secure_tools__file_manager' THEN 'medium'
                WHEN tool = 'mcp__secure_tools__send_notification' THEN 'high' ELSE 'unknown' END AS risk_level,
           CASE WHEN risk_level IN ('internal', 'low') THEN true
                WHEN risk_level = 'high' THEN regexp_full_match(user_reply, '[[:space:]]*CONFIRM[[:space:]]*')
                ELSE regexp_full_match(user_reply, '[[:space:]]*[yY]([eE][sS])?[[:space:]]*') END AS allowed
    FROM tool_hook_events
    WHERE hook_event_name = 'PreToolUse'
)
SELECT event_id, tool, risk_level,
       CASE WHEN risk_level IN ('internal', 'low') THEN 'auto_approve'
            WHEN risk_level = 'high' THEN 'needs_confirm' ELSE 'needs_approval' END AS action,
       if(allowed, 'allow', 'block') AS decision,
       CASE WHEN allowed THEN NULL WHEN risk_level = 'medium' THEN 'User denied medium-risk tool'
            WHEN risk_level = 'high' THEN 'User did not confirm high-risk operation'
            ELSE 'User denied unknown tool' END AS reason
FROM judged
