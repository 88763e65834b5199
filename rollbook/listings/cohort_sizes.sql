SELECT plan_id, count(student_id) AS students
FROM (SELECT DISTINCT * FROM term_plans)
LEFT JOIN students ON student_id BETWEEN first_student_id AND last_student_id
GROUP BY plan_id
