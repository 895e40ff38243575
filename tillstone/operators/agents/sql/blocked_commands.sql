WITH screened AS (
    SELECT DISTINCT event_id, request_id,
           coalesce(CASE WHEN json_valid(tool_input) THEN tool_input ->> 'command' END, '') AS command,
           [text FOR text IN ['rm -rf', 'sudo', '> /dev/', 'mkfs'] IF contains(command, text)][1] AS found
    FROM tool_hook_events
    WHERE hook_event_name = 'PreToolUse' AND tool_name = 'Bash'
)
SELECT event_id, request_id, command, if(found IS NULL, 'allow', 'block') AS decision, 'Dangerous: ' || found AS reason
FROM screened
