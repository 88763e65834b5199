WITH keyed AS (SELECT * FROM ${rule_operands} WHERE kind = 'primary_key')
SELECT row_id, load_id, table_name, 'repeated_key' AS problem,
       count(*) OVER same_key AS copies, min(row_id) OVER same_key AS first_row_id
FROM keyed WHERE a || b IS NOT NULL
WINDOW same_key AS (PARTITION BY load_id, table_name, a, b)
QUALIFY copies > 1
UNION ALL
SELECT row_id, load_id, table_name, 'null_key', NULL, NULL FROM keyed WHERE a || b IS NULL
