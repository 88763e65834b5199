WITH RECURSIVE edge AS ${prerequisite_edges},
path(course_id, prereq_course_id, hops) USING KEY (course_id, prereq_course_id) AS (
    SELECT *, 1 FROM edge
    UNION ALL
    SELECT step.* FROM (
        SELECT DISTINCT path.course_id, edge.prereq_course_id, hops + 1
        FROM path JOIN edge ON edge.course_id = path.prereq_course_id
    ) step ANTI JOIN recurring.path USING (course_id, prereq_course_id)
)
SELECT * FROM path
