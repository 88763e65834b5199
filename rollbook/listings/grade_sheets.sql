SELECT course_code, final_grade, enrollment_id, student_id
FROM enrollments JOIN course_offerings USING (offering_id) JOIN courses USING (course_id)
WHERE status = 'completed'
