WITH spoken AS (
    SELECT DISTINCT request_id, seq,
           coalesce(array_to_string([block.text FOR block IN content IF block.block_type = 'TextBlock'], ''), '')
               AS text
    FROM agent_messages
    WHERE message_type = 'AssistantMessage'
), answers AS (
    SELECT request_id, string_agg(text, '' ORDER BY seq) AS text FROM spoken GROUP BY request_id
), results AS (
    SELECT * FROM agent_messages
    WHERE message_type = 'ResultMessage'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY seq DESC) = 1
), last_calls AS (
    SELECT request_id, [block FOR block IN content IF block.block_type = 'ToolUseBlock'][-1] AS last_call
    FROM agent_messages
    WHERE message_type = 'AssistantMessage' AND last_call IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY seq DESC) = 1
)
SELECT request_id, coalesce(text, '') AS response, last_call.tool_name AS tool_used, last_call.tool_input AS tool_input,
       duration_ms, total_cost_usd AS cost_usd
FROM agent_requests
LEFT JOIN answers USING (request_id) LEFT JOIN results USING (request_id) LEFT JOIN last_calls USING (request_id)
