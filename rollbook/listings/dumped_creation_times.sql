SELECT row_id, load_id, if(outcome = 'omitted', '2025-07-01', typed_value)::TIMESTAMP AS created_at,
       outcome = 'omitted' AS is_default
FROM ${dump_fields} SEMI JOIN ${typed_records} USING (row_id) WHERE column_name = 'created_at'
