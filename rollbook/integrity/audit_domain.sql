SELECT 'courses' AS table_name, course_id AS record_id, 'credits' AS column_name,
       credits::TEXT AS bad_value
FROM courses WHERE credits < 1 OR credits > 10
UNION ALL
SELECT 'course_offerings', offering_id, 'capacity', capacity::TEXT
FROM course_offerings WHERE capacity < 1
UNION ALL
SELECT 'schedule_sessions', session_id, 'day_of_week', day_of_week::TEXT
FROM schedule_sessions WHERE day_of_week < 1 OR day_of_week > 7
UNION ALL
SELECT 'enrollments', enrollment_id, 'status', status
FROM enrollments WHERE status NOT IN ('enrolled', 'completed', 'dropped')
