WITH RECURSIVE reach AS ${prerequisite_reach}, free AS (
    SELECT course_id FROM courses
    EXCEPT
    SELECT course_id FROM reach
    WHERE prereq_course_id IN (SELECT course_id FROM reach WHERE course_id = prereq_course_id)
), walk(course_id, tip, steps) AS (
    SELECT course_id, course_id, 0 FROM free
    UNION
    SELECT walk.course_id, prereq_course_id, steps + 1
    FROM walk JOIN ${prerequisite_edges} edge ON edge.course_id = tip
)
SELECT course_id, max(steps) AS depth, depth IS NULL AS blocked
FROM courses LEFT JOIN walk USING (course_id) GROUP BY course_id
