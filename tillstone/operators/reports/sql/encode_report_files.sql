SELECT path, content IS NOT NULL AS available, base64(content) AS image_base64
FROM report_files
WHERE path LIKE '%.png'
