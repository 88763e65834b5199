SELECT offering_id, format('{}-{}', course_code, offering_id) AS section
FROM course_offerings JOIN courses USING (course_id)
