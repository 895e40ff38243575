WITH spoken AS (
    SELECT DISTINCT request_id, seq,
           coalesce(array_to_string([block.text FOR block IN content IF block.block_type = 'TextBlock'], ''), '')
               AS text
    FROM agent_messages
    WHERE message_type = 'AssistantMessage'
), answers AS (
    SELECT request_id, string_agg(text, '' ORDER BY seq) AS text FROM spoken GROUP BY request_id
), asked AS (
    SELECT *, regexp_replace(prompt, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS question FROM agent_requests
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY requested_at, request_id) AS turn
    FROM asked
    WHERE question <> ''
)
SELECT session_id, (turn + 19) // 20 AS page, count(*) AS turns,
       string_agg('You: ' || question || chr(10) || 'Assistant: ' || coalesce(text, ''), chr(10) ORDER BY turn)
           AS transcript
FROM numbered LEFT JOIN answers USING (request_id)
GROUP BY 1, 2
