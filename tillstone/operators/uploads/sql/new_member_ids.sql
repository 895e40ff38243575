WITH records AS (
    SELECT upload_id, line_no, uploaded_at, regexp_replace(fields[1], '^"(.*)"$', '\1') AS customer_id
    FROM (SELECT *, regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields FROM member_upload)
    WHERE line_no <> 1 AND len(fields) = 24
), highest AS (
    SELECT coalesce(max(try_cast(substr(customer_id, 3) AS BIGINT)), 99999) AS number
    FROM (SELECT customer_id FROM customer_golden_view UNION ALL SELECT customer_id FROM records)
    WHERE regexp_full_match(customer_id, 'M-[0-9]{1,18}')
)
SELECT upload_id, line_no,
       printf('M-%07d', (FROM highest) + row_number() OVER (ORDER BY uploaded_at, upload_id, line_no)) AS customer_id
FROM records
WHERE customer_id = ''
