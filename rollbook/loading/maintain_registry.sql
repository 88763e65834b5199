WITH admitted AS ${admit_students}, applied AS (
    WITH students AS (FROM admitted) FROM ${changes/apply_enrollment_changes}
), deleted AS (
    WITH students AS (FROM admitted), enrollments AS (FROM applied) FROM ${integrity/cascade_delete}
), life(table_name, record_key, since, is_changed) AS (
    SELECT 'students', student_id::TEXT, if(row_id IS NULL, 1, 2), false FROM admitted
    UNION ALL
    SELECT 'enrollments', enrollment_id::TEXT, if(outcome = 'inserted', 3, 1),
           outcome = 'updated' AND (applied.status IS DISTINCT FROM stored.status
               OR applied.final_grade IS DISTINCT FROM stored.final_grade)
    FROM applied LEFT JOIN enrollments stored USING (enrollment_id)
    UNION ALL SELECT 'instructors', instructor_id::TEXT, 1, false FROM instructors
    UNION ALL SELECT 'courses', course_id::TEXT, 1, false FROM courses
    UNION ALL SELECT 'terms', term_id::TEXT, 1, false FROM terms
    UNION ALL SELECT 'course_offerings', offering_id::TEXT, 1, false FROM course_offerings
    UNION ALL SELECT 'schedule_sessions', session_id::TEXT, 1, false FROM schedule_sessions
    UNION ALL
    SELECT 'course_prerequisites', course_id || ',' || prereq_course_id, 1, false
    FROM course_prerequisites
), state AS (
    SELECT number, stage, table_name, column_names, since, is_changed,
           since <= number AND NOT (number = 4 AND cause IS NOT NULL) AS is_present
    FROM (VALUES (1, 'reload'), (2, 'admit'), (3, 'apply'), (4, 'delete')) stages(number, stage)
    CROSS JOIN (
        SELECT table_name, string_agg(column_name, ',' ORDER BY position) AS column_names
        FROM ${declared_columns} GROUP BY table_name
    )
    LEFT JOIN life USING (table_name) LEFT JOIN deleted USING (table_name, record_key)
)
SELECT run, stage, table_name, count(*) FILTER (is_present) AS row_count,
       count(*) FILTER (is_present AND since > 1) AS added,
       count(*) FILTER (NOT is_present AND since = 1) AS removed,
       count(*) FILTER (is_present AND is_changed AND number >= 3) AS changed, column_names
FROM state CROSS JOIN (VALUES (1), (2)) runs(run)
GROUP BY ALL
