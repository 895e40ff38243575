WITH matches AS (
    SELECT report_id, folder, generate_subscripts(images, 1)::INT AS position, unnest(images) AS image
    FROM (SELECT *, regexp_extract_all(markdown, '!\[[^\]]*\]\([^)]+\)') AS images FROM report_documents)
), resolved AS (
    SELECT report_id, position,
           regexp_extract(image, '!\[([^\]]*)\]\(([^)]+)\)', 1) AS alt_text,
           regexp_extract(image, '!\[([^\]]*)\]\(([^)]+)\)', 2) AS target,
           coalesce(nullif(list_reduce(
               string_split('/' || if(target LIKE '/%', '', folder || '/') || target, '/'),
               lambda walked, step: CASE WHEN step IN ('', '.') THEN walked
                                         WHEN step = '..' THEN regexp_replace(walked, '/[^/]*$', '')
                                         ELSE walked || '/' || step END), ''), '/') AS resolved_path
    FROM matches
)
SELECT resolved.*, content IS NOT NULL AS found
FROM resolved LEFT JOIN report_files ON path = resolved_path
