SELECT row_id, field.load_id, field.table_name, column_name, outcome AS problem
FROM ${dump_fields} field JOIN ${rule_operands} USING (row_id)
WHERE kind = 'not_null' AND rule_columns = column_name AND outcome <> 'ok'
