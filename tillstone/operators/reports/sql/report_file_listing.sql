SELECT path, regexp_replace(path, '/?[^/]*$', '') AS folder, regexp_extract(path, '[^/]*$') AS file_name,
       octet_length(content) AS size_bytes, size_bytes / 1024::DOUBLE AS size_kb,
       count(*) OVER (PARTITION BY folder) AS folder_files
FROM report_files
