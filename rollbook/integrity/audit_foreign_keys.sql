WITH pointer AS (
    UNPIVOT (
        SELECT 'course_offerings' AS table_name, offering_id::TEXT AS record_key,
               course_id, term_id, instructor_id
        FROM course_offerings
        UNION ALL BY NAME
        SELECT 'schedule_sessions' AS table_name, session_id::TEXT AS record_key, offering_id
        FROM schedule_sessions
        UNION ALL BY NAME
        SELECT 'enrollments' AS table_name, enrollment_id::TEXT AS record_key,
               offering_id, student_id
        FROM enrollments
        UNION ALL BY NAME
        SELECT 'course_prerequisites' AS table_name,
               course_id || ',' || prereq_course_id AS record_key, *
        FROM course_prerequisites
    ) ON COLUMNS('_id$') INTO NAME column_name VALUE missing_id
), present(column_name, missing_id) AS (
    SELECT unnest(['course_id', 'prereq_course_id']), course_id FROM courses
    UNION ALL SELECT 'term_id', term_id FROM terms
    UNION ALL SELECT 'instructor_id', instructor_id FROM instructors
    UNION ALL SELECT 'offering_id', offering_id FROM course_offerings
    UNION ALL SELECT 'student_id', student_id FROM students
)
SELECT * FROM pointer ANTI JOIN present USING (column_name, missing_id)
