SELECT instructor_id, count(DISTINCT student_id) AS students
FROM enrollments JOIN course_offerings USING (offering_id) JOIN instructors USING (instructor_id)
WHERE status IN ('enrolled', 'completed') GROUP BY instructor_id
