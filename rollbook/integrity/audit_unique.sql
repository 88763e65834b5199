SELECT *, count(*) AS copies
FROM (
    SELECT 'stored', 'students', email FROM students
    UNION ALL SELECT 'stored', 'instructors', email FROM instructors
    UNION ALL SELECT 'stored', 'courses', course_code FROM courses
    UNION ALL SELECT 'stored', 'terms', name FROM terms
    UNION ALL SELECT 'stored', 'enrollments', offering_id || ',' || student_id FROM enrollments
    UNION ALL
    SELECT load_id::TEXT, table_name, if(table_name = 'enrollments', a || ',' || b, a)
    FROM ${rule_operands} WHERE kind = 'unique'
) keyed(source, table_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
