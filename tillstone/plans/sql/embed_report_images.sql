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
), rewritten AS (
    SELECT report_id, count(content) AS found, count(*) - count(content) AS lost,
           list('![' || alt_text || '](' || coalesce('data:image/png;base64,' || base64(content), target) || ')'
                ORDER BY position) AS images
    FROM resolved LEFT JOIN report_files ON path = resolved_path
    GROUP BY report_id
)
SELECT report_id,
       list_aggregate(list_transform(regexp_split_to_array(markdown, '!\[[^\]]*\]\([^)]+\)'),
                                     lambda gap, i: gap || coalesce(images[i], '')), 'string_agg', '') AS markdown,
       coalesce(found, 0)::INT AS embedded, coalesce(lost, 0)::INT AS missing
FROM report_documents LEFT JOIN rewritten USING (report_id)
