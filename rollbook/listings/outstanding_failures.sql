SELECT student_id, course_id
FROM ${graded_work} JOIN students USING (student_id) JOIN courses USING (course_id)
GROUP BY ALL HAVING max(final_grade) < 60
