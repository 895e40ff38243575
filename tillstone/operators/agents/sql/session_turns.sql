WITH spoken AS (
    SELECT DISTINCT request_id, seq,
           coalesce(array_to_string([block.text FOR block IN content IF block.block_type = 'TextBlock'], ''), '')
               AS text
    FROM agent_messages
    WHERE message_type = 'AssistantMessage'
), answers AS (
    SELECT request_id, string_agg(text, '' ORDER BY seq) AS text FROM spoken GROUP BY request_id
)
SELECT session_id, (row_number() OVER turns)::INT AS turn, request_id, prompt AS question, text AS response,
       lead(prompt) OVER turns AS follow_up
FROM agent_requests LEFT JOIN answers USING (request_id)
WINDOW turns AS (PARTITION BY session_id ORDER BY requested_at, request_id)
