WITH split AS (
    SELECT *, [nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM member_upload
    WHERE line_no <> 1
), converted AS (
    SELECT *, struct_pack(
        customer_id := f[1],
        first_name := f[2],
        last_name := f[3],
        email := f[4],
        phone := f[5],
        home_club_id := try_cast(regexp_extract(f[6], '^-?[0-9]+$') AS BIGINT),
        membership_tier := f[7],
        member_since := try_cast(regexp_extract(f[8], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE),
        lifetime_spend := try_cast(regexp_extract(f[9], '^-?[0-9]{1,308}([.][0-9]+)?$') AS DOUBLE),
        total_visits := try_cast(regexp_extract(f[10], '^-?[0-9]+$') AS INT),
        avg_basket_size := try_cast(regexp_extract(f[11], '^-?[0-9]{1,308}([.][0-9]+)?$') AS DOUBLE),
        last_visit_date := try_cast(regexp_extract(f[12], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE),
        spend_grocery := try_cast(regexp_extract(f[13], '^-?[0-9]{1,308}([.][0-9]+)?$') AS DOUBLE),
        spend_fresh_produce := try_cast(regexp_extract(f[14], '^-?[0-9]{1,308}([.][0-9]+)?$') AS DOUBLE),
        spend_meat_seafood := try_cast(regexp_extract(f[15], '^-?[0-9]{1,308}([.][0-9]+)?$') AS DOUBLE),
        spend_bakery := try_cast(regexp_extract(f[16], '^-?[0-9]{1,308}([.][0-9]+)?$') AS DOUBLE),
        spend_frozen_foods := try_cast(regexp_extract(f[17], '^-?[0-9]{1,308}([.][0-9]+)?$') AS DOUBLE),
        spend_beverages := try_cast(regexp_extract(f[18], '^-?[0-9]{1,308}([.][0-9]+)?$') AS DOUBLE),
        spend_household := try_cast(regexp_extract(f[19], '^-?[0-9]{1,308}([.][0-9]+)?$') AS DOUBLE),
        spend_electronics := try_cast(regexp_extract(f[20], '^-?[0-9]{1,308}([.][0-9]+)?$') AS DOUBLE),
        spend_health_beauty := try_cast(regexp_extract(f[21], '^-?[0-9]{1,308}([.][0-9]+)?$') AS DOUBLE),
        spend_home_garden := try_cast(regexp_extract(f[22], '^-?[0-9]{1,308}([.][0-9]+)?$') AS DOUBLE),
        spend_apparel := try_cast(regexp_extract(f[23], '^-?[0-9]{1,308}([.][0-9]+)?$') AS DOUBLE),
        spend_gas_station := try_cast(regexp_extract(f[24], '^-?[0-9]{1,308}([.][0-9]+)?$') AS DOUBLE)
    ) AS typed
    FROM split
), judged AS (
    SELECT *, CASE WHEN f IS NULL OR len(f) <> 24 THEN 'malformed'
                   WHEN list_count(f) > list_count([
                    typed.customer_id::VARCHAR, typed.first_name::VARCHAR, typed.last_name::VARCHAR,
                    typed.email::VARCHAR, typed.phone::VARCHAR, typed.home_club_id::VARCHAR,
                    typed.membership_tier::VARCHAR, typed.member_since::VARCHAR, typed.lifetime_spend::VARCHAR,
                    typed.total_visits::VARCHAR, typed.avg_basket_size::VARCHAR, typed.last_visit_date::VARCHAR,
                    typed.spend_grocery::VARCHAR, typed.spend_fresh_produce::VARCHAR,
                    typed.spend_meat_seafood::VARCHAR, typed.spend_bakery::VARCHAR,
                    typed.spend_frozen_foods::VARCHAR, typed.spend_beverages::VARCHAR,
                    typed.spend_household::VARCHAR, typed.spend_electronics::VARCHAR,
                    typed.spend_health_beauty::VARCHAR, typed.spend_home_garden::VARCHAR,
                    typed.spend_apparel::VARCHAR, typed.spend_gas_station::VARCHAR
                   ]) THEN 'bad_value' ELSE 'loaded' END AS status
    FROM converted
)
SELECT upload_id, line_no, status, unnest(CASE WHEN status = 'loaded' THEN typed END) FROM judged
