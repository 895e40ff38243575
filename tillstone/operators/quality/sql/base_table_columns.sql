WITH filled AS (
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM store_sales_monthly)
          ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled_rows)
    UNION ALL
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM customer_golden_view)
          ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled_rows)
)
SELECT table_name, ordinal_position::INT AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type,
       row_count, row_count - filled_rows AS null_count, 100 * null_count / nullif(row_count, 0)::DOUBLE AS null_pct
FROM information_schema.columns JOIN filled USING (column_name)
WHERE table_name IN ('store_sales_monthly', 'customer_golden_view')
