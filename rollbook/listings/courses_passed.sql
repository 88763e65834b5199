SELECT * FROM ${passed_courses}
SEMI JOIN students USING (student_id) SEMI JOIN courses USING (course_id)
