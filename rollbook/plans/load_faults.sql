-- Each raw record with each rule that it breaks, or with the reason why it can't be typed.
WITH operand AS ${rule_operands}, counted AS (
    SELECT *, count(*) OVER (PARTITION BY load_id, table_name, kind, rule_columns, a, b) AS copies
    FROM operand
)
SELECT row_id, load_id, table_name, kind, rule_columns
FROM counted child
WHERE CASE
    WHEN kind = 'not_null' THEN a IS NULL
    WHEN kind = 'primary_key' THEN a IS NULL OR b IS NULL OR copies > 1
    WHEN kind = 'unique' THEN a IS NOT NULL AND b IS NOT NULL AND copies > 1
    WHEN kind = 'foreign_key' THEN a IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM operand parent
        WHERE parent.kind = 'primary_key' AND parent.load_id = child.load_id AND parent.a = child.a
          AND parent.rule_columns = replace(child.rule_columns, 'prereq_', ''))
    WHEN rule_columns = 'credits' THEN try_cast(a AS INT) NOT BETWEEN 1 AND 10
    WHEN rule_columns = 'capacity' THEN try_cast(a AS INT) <= 0
    WHEN rule_columns = 'day_of_week' THEN try_cast(a AS INT) NOT BETWEEN 1 AND 7
    WHEN rule_columns = 'status' THEN a NOT IN ('enrolled', 'completed', 'dropped')
    WHEN rule_columns = 'start_date,end_date' THEN a >= b
    WHEN rule_columns = 'start_time,end_time' THEN try_cast(a AS INT) >= try_cast(b AS INT)
    ELSE a = b
END
UNION ALL
SELECT DISTINCT row_id, load_id, '*', if(outcome = 'bad', 'bad_value', outcome), '*'
FROM ${dump_fields} WHERE outcome IN ('bad', 'unreadable')
