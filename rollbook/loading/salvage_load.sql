WITH RECURSIVE operand AS ${rule_operands}, unsound AS (
    SELECT row_id, if(table_name = '*', kind, 'broken_rule') AS reason FROM ${load_faults}
    WHERE kind NOT IN ('primary_key', 'unique', 'foreign_key')
    UNION
    SELECT row_id, 'broken_rule' FROM operand WHERE kind = 'primary_key' AND a || b IS NULL
), repeated AS (
    SELECT DISTINCT row_id, 'repeated_key' AS reason FROM operand ANTI JOIN unsound USING (row_id)
    WHERE kind IN ('primary_key', 'unique') AND a || b IS NOT NULL
    QUALIFY row_id > min(row_id) OVER (PARTITION BY load_id, table_name, kind, a, b)
), standing AS (
    SELECT * FROM operand ANTI JOIN unsound USING (row_id) ANTI JOIN repeated USING (row_id)
), link AS (
    SELECT child.row_id, parent.row_id AS parent_row
    FROM (SELECT * FROM standing WHERE kind = 'foreign_key' AND a IS NOT NULL) child
    LEFT JOIN (SELECT * FROM standing WHERE kind = 'primary_key') parent
        ON parent.load_id = child.load_id AND parent.a = child.a
       AND parent.rule_columns = replace(child.rule_columns, 'prereq_', '')
), orphan AS (
    SELECT row_id FROM link WHERE parent_row IS NULL
    UNION
    SELECT link.row_id FROM link JOIN orphan ON orphan.row_id = parent_row
)
SELECT row_id, load_id, target_table, reason
FROM load_rows
JOIN (FROM unsound UNION FROM repeated UNION SELECT row_id, 'orphan' FROM orphan) USING (row_id)
