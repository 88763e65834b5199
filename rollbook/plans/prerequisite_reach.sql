-- Each course with every course that it reaches along one or more edges.
WITH RECURSIVE edge AS ${prerequisite_edges}, reach AS (
    SELECT * FROM edge
    UNION
    SELECT reach.course_id, edge.prereq_course_id
    FROM reach JOIN edge ON edge.course_id = reach.prereq_course_id
)
SELECT * FROM reach
