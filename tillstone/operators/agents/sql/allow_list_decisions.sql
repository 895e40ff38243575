WITH judged AS (
    SELECT DISTINCT event_id, coalesce(tool_name, 'unknown') AS tool,
           CASE WHEN json_valid(tool_input) THEN tool_input END AS arguments,
           CASE WHEN tool IN ('Read', 'Glob') THEN 'safe'
                WHEN tool IN ('Bash', 'Write', 'Edit') THEN 'prompt' ELSE 'unknown' END AS tool_class,
           tool_class = 'safe' OR regexp_full_match(user_reply, '[[:space:]]*[yY]([eE][sS])?[[:space:]]*') AS allowed
    FROM tool_hook_events
    WHERE hook_event_name = 'PreToolUse'
)
SELECT event_id, tool, tool_class, if(allowed, 'allow', 'block') AS decision,
       CASE WHEN allowed THEN NULL WHEN tool_class = 'prompt' THEN 'User denied permission'
            ELSE 'User denied unknown tool' END AS reason,
       CASE WHEN tool = 'Bash' THEN coalesce(arguments ->> 'command', '')
            WHEN tool IN ('Write', 'Edit') THEN coalesce(arguments ->> 'file_path', '') END AS detail
FROM judged
