SELECT term, course_code, title,
       count(enrollment_id) AS total_enrollments,
       count(CASE status WHEN 'enrolled' THEN 1 END) AS currently_enrolled,
       count(CASE status WHEN 'completed' THEN 1 END) AS completed,
       count(CASE status WHEN 'dropped' THEN 1 END) AS dropped
FROM ${latest_offerings} JOIN courses USING (course_id) LEFT JOIN enrollments USING (offering_id)
GROUP BY ALL
