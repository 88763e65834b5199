SELECT * FROM enrollments WHERE status = 'completed' AND abs(final_grade - 60) <= 2
