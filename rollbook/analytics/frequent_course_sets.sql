WITH choice AS ${course_choices}, pair AS (
    SELECT student_id, term_id, a.course_id AS course_1, b.course_id AS course_2
    FROM choice a JOIN choice b USING (student_id, term_id) WHERE a.course_id < b.course_id
)
SELECT course_1, course_2, course_id AS course_3, count(*) AS baskets
FROM (
    SELECT * FROM pair
    UNION ALL BY NAME
    SELECT * FROM pair JOIN choice USING (student_id, term_id) WHERE course_id > course_2
)
GROUP BY ALL HAVING count(*) >= 5
