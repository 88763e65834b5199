SELECT offering_id, name AS term, course_code
FROM course_offerings JOIN terms USING (term_id) JOIN courses USING (course_id)
