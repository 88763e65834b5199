SELECT student_id, start_date, term_id
FROM enrollments JOIN students USING (student_id)
JOIN course_offerings USING (offering_id) JOIN terms USING (term_id)
WHERE status IN ('enrolled', 'completed')
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY start_date DESC, term_id DESC) = 1
