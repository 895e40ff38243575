WITH pieces AS (
    SELECT *, min(seq) FILTER (message_type = 'ResultMessage') OVER (PARTITION BY request_id) AS last_seq,
           array_to_string([block.text FOR block IN content IF block.block_type = 'TextBlock'], '') AS text
    FROM (SELECT DISTINCT * FROM agent_messages WHERE seq >= 0)
)
SELECT request_id, count(*)::INT AS messages,
       coalesce(string_agg(text, '' ORDER BY seq) FILTER (message_type = 'AssistantMessage'), '') AS response,
       max(duration_ms) FILTER (seq = last_seq) AS duration_ms, max(is_error) FILTER (seq = last_seq) AS is_error
FROM pieces
WHERE seq <= last_seq
GROUP BY request_id, last_seq
HAVING count(*) - 1 = last_seq
