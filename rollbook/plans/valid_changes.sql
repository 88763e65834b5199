-- Distinct changes with an allowed status whose student and offering exist.
SELECT DISTINCT * FROM enrollment_changes
SEMI JOIN students USING (student_id)
SEMI JOIN course_offerings USING (offering_id)
WHERE status IN ('enrolled', 'completed', 'dropped')
