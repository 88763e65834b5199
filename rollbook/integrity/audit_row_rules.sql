SELECT 'terms' AS table_name, term_id AS record_id, start_date::TEXT AS left_value,
       end_date::TEXT AS right_value
FROM terms WHERE start_date >= end_date
UNION ALL
SELECT 'schedule_sessions', session_id, start_time::TEXT, end_time::TEXT
FROM schedule_sessions WHERE start_time >= end_time
UNION ALL
SELECT 'course_prerequisites', course_id, course_id::TEXT, prereq_course_id::TEXT
FROM course_prerequisites WHERE course_id = prereq_course_id
