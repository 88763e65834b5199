SELECT * FROM course_offerings WHERE instructor_id IS NULL AND term_id IS NOT NULL
