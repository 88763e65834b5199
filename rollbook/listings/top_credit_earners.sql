SELECT student_id, sum(credits)::BIGINT AS credits_earned
FROM ${passed_courses} JOIN courses USING (course_id) JOIN students USING (student_id)
GROUP BY student_id ORDER BY credits_earned DESC, student_id LIMIT 100
