WITH messages AS (
    SELECT DISTINCT request_id, seq, message_type,
           CASE WHEN message_type = 'AssistantMessage' THEN [block.block_type FOR block IN content] END AS kinds
    FROM agent_messages
)
SELECT request_id,
       count(*) FILTER (message_type = 'UserMessage') AS user_messages,
       count(*) FILTER (message_type = 'AssistantMessage') AS assistant_messages,
       count(*) FILTER (message_type = 'SystemMessage') AS system_messages,
       count(*) FILTER (message_type = 'ResultMessage') AS result_messages,
       coalesce(sum(len([1 FOR kind IN kinds IF kind = 'TextBlock'])), 0)::BIGINT AS text_blocks,
       coalesce(sum(len([1 FOR kind IN kinds IF kind = 'ThinkingBlock'])), 0)::BIGINT AS thinking_blocks,
       coalesce(sum(len([1 FOR kind IN kinds IF kind = 'ToolUseBlock'])), 0)::BIGINT AS tool_use_blocks,
       coalesce(sum(len([1 FOR kind IN kinds IF kind = 'ToolResultBlock'])), 0)::BIGINT AS tool_result_blocks
FROM agent_requests LEFT JOIN messages USING (request_id)
GROUP BY request_id
