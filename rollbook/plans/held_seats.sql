-- The seats that existing students hold in the latest term.
SELECT student_id, offering_id, course_id, capacity, min(enrollment_id) AS first_enrollment_id
FROM enrollments JOIN students USING (student_id) JOIN ${latest_offerings} USING (offering_id)
WHERE status = 'enrolled'
GROUP BY ALL
