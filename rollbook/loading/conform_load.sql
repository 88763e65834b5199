SELECT row_id, table_name AS target_table, column_name, outcome, typed_value FROM ${dump_fields}
