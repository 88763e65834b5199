-- Each typed record with each rule of its table, and the one or two values that the rule is about.
SELECT row_id, load_id, table_name, kind, rule_columns,
       fields[string_split(rule_columns, ',')[1]] AS a,
       fields[string_split(rule_columns, ',')[-1]] AS b
FROM ${typed_records} JOIN ${declared_rules} USING (table_name)
