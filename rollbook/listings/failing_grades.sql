SELECT * FROM enrollments WHERE status = 'completed' AND final_grade < 60
