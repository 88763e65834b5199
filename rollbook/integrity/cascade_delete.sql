WITH student AS (
    SELECT student_id AS id FROM students SEMI JOIN delete_requests USING (student_id)
), offering AS (
    SELECT offering_id AS id FROM course_offerings SEMI JOIN delete_requests USING (offering_id)
), course AS (
    SELECT course_id AS id FROM courses
    SEMI JOIN delete_requests USING (course_id) ANTI JOIN course_offerings USING (course_id)
)
SELECT 'students' AS table_name, id::TEXT AS record_key, 'requested' AS cause FROM student
UNION ALL SELECT 'course_offerings', id::TEXT, 'requested' FROM offering
UNION ALL SELECT 'courses', id::TEXT, 'requested' FROM course
UNION ALL
SELECT 'instructors', instructor_id::TEXT, 'requested' FROM instructors
SEMI JOIN delete_requests USING (instructor_id) ANTI JOIN course_offerings USING (instructor_id)
UNION ALL
SELECT 'terms', term_id::TEXT, 'requested' FROM terms
SEMI JOIN delete_requests USING (term_id) ANTI JOIN course_offerings USING (term_id)
UNION ALL
SELECT 'schedule_sessions', session_id::TEXT, 'cascade' FROM schedule_sessions
WHERE offering_id IN (FROM offering)
UNION ALL
SELECT 'enrollments', enrollment_id::TEXT, 'cascade' FROM enrollments
WHERE offering_id IN (FROM offering) OR student_id IN (FROM student)
UNION ALL
SELECT 'course_prerequisites', course_id || ',' || prereq_course_id, 'cascade'
FROM course_prerequisites WHERE course_id IN (FROM course) OR prereq_course_id IN (FROM course)
