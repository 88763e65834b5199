SELECT enrollment_id, final_grade, round(final_grade * 0.2, 2)::DECIMAL(7, 2) AS rescaled_grade
FROM enrollments WHERE status = 'completed' AND final_grade IS NOT NULL
