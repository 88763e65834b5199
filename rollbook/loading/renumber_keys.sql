SELECT enrollment_id,
       row_number() OVER (ORDER BY new_offering_id, new_student_id, enrollment_id)
           AS new_enrollment_id,
       new_offering_id, new_student_id
FROM enrollments
LEFT JOIN (
    SELECT student_id, row_number() OVER (ORDER BY email) AS new_student_id FROM students
) USING (student_id)
LEFT JOIN (
    SELECT offering_id,
           row_number() OVER (ORDER BY term_id, course_id, offering_id) AS new_offering_id
    FROM course_offerings
) USING (offering_id)
