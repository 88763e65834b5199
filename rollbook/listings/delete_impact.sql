WITH hit AS (
    SELECT request_id, enrollment_id FROM delete_requests LEFT JOIN enrollments USING (student_id)
    UNION
    SELECT request_id, enrollment_id FROM delete_requests JOIN enrollments USING (offering_id)
)
SELECT request_id, count(enrollment_id) AS enrollments FROM hit GROUP BY request_id
