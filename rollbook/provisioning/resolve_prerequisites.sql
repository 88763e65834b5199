WITH named AS (
    SELECT course.course_id, needed.course_id AS prereq_course_id,
           count(DISTINCT plan_id) AS plan_lines
    FROM (SELECT plan_id, course_code, unnest(prereq_codes) AS prereq_code FROM term_plans)
    JOIN courses course USING (course_code)
    JOIN courses needed ON needed.course_code = prereq_code
    GROUP BY ALL
)
SELECT named.*, CASE WHEN named.course_id = named.prereq_course_id THEN 'refused'
                     WHEN edge.course_id IS NULL THEN 'added' ELSE 'present' END AS outcome
FROM named LEFT JOIN course_prerequisites edge USING (course_id, prereq_course_id)
