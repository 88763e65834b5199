-- Graded completions in existing offerings.
SELECT * FROM enrollments JOIN course_offerings USING (offering_id)
WHERE status = 'completed' AND final_grade IS NOT NULL
