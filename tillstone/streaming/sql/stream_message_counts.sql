WITH messages AS (
    SELECT DISTINCT * FROM agent_messages
), seen AS (
    SELECT 'message' AS kind, message_type AS type_name FROM messages
    UNION ALL
    SELECT 'block', unnest(content).block_type FROM messages WHERE message_type = 'AssistantMessage'
), counted AS (
    SELECT 'message' AS kind, unnest(['UserMessage', 'AssistantMessage', 'SystemMessage', 'ResultMessage']) AS type_name
    UNION ALL
    SELECT 'block', unnest(['TextBlock', 'ThinkingBlock', 'ToolUseBlock', 'ToolResultBlock'])
)
SELECT kind, type_name, count(seen.kind) AS total
FROM counted LEFT JOIN seen USING (kind, type_name)
GROUP BY kind, type_name
