WITH split AS (
    SELECT *, [nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM sales_upload
    WHERE line_no <> 1
), converted AS (
    SELECT *, struct_pack(
        store_id := try_cast(regexp_extract(f[1], '^-?[0-9]+$') AS BIGINT),
        month := try_cast(regexp_extract(f[2], '^[0-9]{4}-[0-9]{2}$') || '-01' AS DATE),
        category := f[3],
        revenue := try_cast(regexp_extract(f[4], '^-?[0-9]{1,308}([.][0-9]+)?$') AS DOUBLE),
        transaction_count := try_cast(regexp_extract(f[5], '^-?[0-9]+$') AS INT),
        units_sold := try_cast(regexp_extract(f[6], '^-?[0-9]+$') AS INT)
    ) AS typed
    FROM split
), judged AS (
    SELECT *, CASE WHEN f IS NULL OR len(f) <> 6 THEN 'malformed'
                   WHEN f[1] IS NULL OR f[2] IS NULL OR list_count(f) > list_count([
                    typed.store_id::VARCHAR, typed.month::VARCHAR, typed.category::VARCHAR, typed.revenue::VARCHAR,
                    typed.transaction_count::VARCHAR, typed.units_sold::VARCHAR
                   ]) THEN 'bad_value' ELSE 'loaded' END AS status
    FROM converted
)
SELECT upload_id, line_no, status, unnest(CASE WHEN status = 'loaded' THEN typed END) FROM judged
