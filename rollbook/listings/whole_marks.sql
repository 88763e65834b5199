SELECT enrollment_id, round(final_grade)::INT AS mark,
       final_grade BETWEEN 59.5 AND 59.99 AS misleading
FROM enrollments WHERE status = 'completed' AND final_grade IS NOT NULL
