SELECT offering_id, count(enrollment_id) AS demand,
       count(enrollment_id) / (SELECT nullif(count(*), 0) FROM enrollments) AS share
FROM course_offerings LEFT JOIN enrollments USING (offering_id) GROUP BY offering_id
