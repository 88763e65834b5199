WITH record(table_name, body) AS (
    SELECT 'students', to_json(t) FROM students t
    UNION ALL SELECT 'instructors', to_json(t) FROM instructors t
    UNION ALL SELECT 'courses', to_json(t) FROM courses t
    UNION ALL SELECT 'terms', to_json(t) FROM terms t
    UNION ALL SELECT 'course_offerings', to_json(t) FROM course_offerings t
    UNION ALL SELECT 'schedule_sessions', to_json(t) FROM schedule_sessions t
    UNION ALL SELECT 'enrollments', to_json(t) FROM enrollments t
    UNION ALL SELECT 'course_prerequisites', to_json(t) FROM course_prerequisites t
)
SELECT table_name, column_name, position, count(body) AS row_count,
       count(body) - count(body ->> column_name) AS null_count,
       count(DISTINCT body ->> column_name) AS distinct_count
FROM ${declared_columns} LEFT JOIN record USING (table_name)
GROUP BY table_name, column_name, position
