SELECT status, count(*) AS enrollments FROM enrollments GROUP BY status
