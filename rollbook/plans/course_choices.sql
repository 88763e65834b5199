-- Each student, term and course taken, all existing.
SELECT DISTINCT student_id, start_date, term_id, course_id
FROM ${coursework} WHERE status IN ('enrolled', 'completed')
