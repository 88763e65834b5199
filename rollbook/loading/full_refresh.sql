WITH verdict AS (
    SELECT DISTINCT load_id, load_id NOT IN (SELECT load_id FROM ${load_faults}) AS accepted
    FROM load_rows
)
SELECT verdict.load_id, table_name, accepted, count(row_id) AS rows_offered,
       count(row_id) FILTER (accepted) AS rows_written
FROM verdict CROSS JOIN (SELECT DISTINCT table_name FROM ${declared_columns})
LEFT JOIN load_rows ON load_rows.load_id = verdict.load_id AND target_table = table_name
GROUP BY ALL
