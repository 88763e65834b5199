SELECT student_id, count(*) AS failed_courses, sum(credits)::BIGINT AS credits_owed
FROM ${outstanding_failures} JOIN courses USING (course_id)
GROUP BY ALL HAVING count(*) >= 2
