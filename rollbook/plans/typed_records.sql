-- The readable records without a bad value, each with a map from column to value as text.
SELECT row_id, load_id, table_name, map_from_entries(list((column_name, typed_value))) AS fields
FROM ${dump_fields}
GROUP BY row_id, load_id, table_name
HAVING bool_and(outcome NOT IN ('bad', 'unreadable'))
