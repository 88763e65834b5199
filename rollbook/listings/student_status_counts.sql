SELECT student_id, count(*) FILTER (status = 'enrolled') AS enrolled,
       count(*) FILTER (status = 'completed') AS completed,
       count(*) FILTER (status = 'dropped') AS dropped
FROM enrollments JOIN students USING (student_id) GROUP BY student_id
