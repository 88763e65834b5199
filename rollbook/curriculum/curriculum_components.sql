WITH RECURSIVE edge AS ${prerequisite_edges}, link(course_id, other_id) AS (
    SELECT unnest([course_id, prereq_course_id]), unnest([prereq_course_id, course_id]) FROM edge
), member(course_id, component_id) USING KEY (course_id) AS (
    SELECT course_id, course_id FROM courses
    UNION ALL
    SELECT other_id, min(member.component_id)
    FROM member JOIN link USING (course_id)
    JOIN recurring.member known ON known.course_id = other_id
    WHERE member.component_id < known.component_id GROUP BY other_id
)
SELECT course_id, component_id, count(*) OVER component AS component_size,
       (sum(credits) OVER component)::BIGINT AS component_credits
FROM member JOIN courses USING (course_id)
WINDOW component AS (PARTITION BY component_id)
