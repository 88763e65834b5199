SELECT change_id, offering_id, student_id, (changed_at::DATE - start_date)::INT AS days_late
FROM ${valid_changes} JOIN course_offerings USING (offering_id) JOIN terms USING (term_id)
WHERE status = 'enrolled' AND days_late > 0
