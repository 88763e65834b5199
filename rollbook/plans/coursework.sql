-- Enrollments whose student, offering, term and course exist, with the columns of all five.
SELECT * RENAME (name AS term)
FROM enrollments
JOIN students USING (student_id)
JOIN course_offerings USING (offering_id)
JOIN terms USING (term_id)
JOIN courses USING (course_id)
