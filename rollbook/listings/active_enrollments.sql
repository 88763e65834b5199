SELECT * FROM enrollments WHERE status IN ('enrolled', 'completed')
