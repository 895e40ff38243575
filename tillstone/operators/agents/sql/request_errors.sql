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
)
SELECT request_id,
       if(failure IS NULL, 'ResultError', failure.kind) AS error_type,
       CASE WHEN failure IS NULL THEN 'Error in result'
            WHEN failure.kind = 'ProcessError'
            THEN 'Exit code ' || coalesce(failure.exit_code::VARCHAR, 'None') || ': '
                 || coalesce(failure.stderr, 'None')
            ELSE failure.message END AS error,
       text AS response, duration_ms
FROM agent_requests LEFT JOIN answers USING (request_id) LEFT JOIN results USING (request_id)
WHERE failure IS NOT NULL
   OR request_id IN (SELECT request_id FROM agent_messages WHERE message_type = 'ResultMessage' AND is_error)
