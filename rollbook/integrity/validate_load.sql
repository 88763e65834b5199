SELECT load_id, table_name, kind, rule_columns, count(row_id) AS violations,
       sum(count(row_id)) OVER (PARTITION BY load_id) = 0 AS accepted
FROM (SELECT DISTINCT load_id FROM load_rows)
CROSS JOIN (
    FROM ${declared_rules} UNION ALL VALUES ('*', 'unreadable', '*'), ('*', 'bad_value', '*')
)
LEFT JOIN ${load_faults} USING (load_id, table_name, kind, rule_columns)
GROUP BY load_id, table_name, kind, rule_columns
