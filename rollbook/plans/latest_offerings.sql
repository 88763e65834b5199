-- The offerings of the latest term, with its name.
SELECT course_offerings.*, name AS term
FROM course_offerings JOIN ${latest_term} USING (term_id)
