-- Every declared field of every raw record, with its outcome and its typed value as text.
WITH record AS (
    SELECT row_id, load_id, target_table AS table_name,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
                THEN payload END AS body
    FROM load_rows
), field AS (
    SELECT row_id, load_id, table_name, column_name,
           json_exists(body, '$.' || column_name) AS present,
           json_extract_string(body, '$.' || column_name) AS raw,
           trim(raw, ' ') AS bare
    FROM record JOIN ${declared_columns} USING (table_name)
    WHERE body IS NOT NULL
), typed AS (
    SELECT *, CASE
        WHEN column_name LIKE '%_id' THEN
            if(regexp_full_match(bare, '[+-]?\d+'), try_cast(bare AS BIGINT)::TEXT, NULL)
        WHEN column_name IN ('credits', 'capacity', 'day_of_week') THEN
            if(regexp_full_match(bare, '[+-]?\d+'), try_cast(bare AS INT)::TEXT, NULL)
        WHEN column_name = 'final_grade' THEN
            if(regexp_full_match(bare, '[+-]?\d+(\.\d+)?')
                   AND abs(round(try_cast(bare AS DECIMAL(38, 25)), 2)) < 1000,
               round(try_cast(bare AS DECIMAL(38, 25)), 2)::TEXT, NULL)
        WHEN column_name LIKE '%_date' THEN
            if(regexp_full_match(bare, '\d{4}-\d\d-\d\d'), try_cast(bare AS DATE)::TEXT, NULL)
        WHEN column_name = 'created_at' THEN
            if(regexp_full_match(bare, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'),
               try_strptime(bare, '%Y-%m-%d %H:%M:%S')::TEXT, NULL)
        WHEN column_name LIKE '%_time' THEN
            if(regexp_full_match(bare, '\d\d:\d\d(:\d\d)?'),
               epoch(try_cast(bare AS TIME))::INT::TEXT, NULL)
        ELSE raw
    END AS typed_value
    FROM field
)
SELECT row_id, load_id, table_name, column_name,
       CASE WHEN NOT present THEN 'omitted' WHEN raw IS NULL THEN 'null'
            WHEN typed_value IS NULL THEN 'bad' ELSE 'ok' END AS outcome,
       typed_value
FROM typed
UNION ALL
SELECT row_id, load_id, table_name, '*', 'unreadable', NULL
FROM record ANTI JOIN field USING (row_id)
