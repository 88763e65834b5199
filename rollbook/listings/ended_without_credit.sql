SELECT * FROM enrollments
WHERE status = 'dropped' OR (status = 'completed' AND coalesce(final_grade, 0) < 60)
