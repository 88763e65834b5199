SELECT * FROM enrollments
