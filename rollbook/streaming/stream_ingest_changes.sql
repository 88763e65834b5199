SELECT DISTINCT change_id, offering_id, student_id, status, final_grade, changed_at, term_id,
       received_at::DATE AS received_on, received_at - changed_at > INTERVAL 1 HOUR AS is_late
FROM enrollment_changes LEFT JOIN course_offerings USING (offering_id)
