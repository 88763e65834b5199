WITH RECURSIVE edge AS (
    SELECT *, count(*) OVER (PARTITION BY course_id) AS ways FROM ${prerequisite_edges}
), scored(step, course_id, demand, score) AS (
    SELECT 0, course_id, count(enrollment_id), count(enrollment_id)::DOUBLE
    FROM courses
    LEFT JOIN course_offerings USING (course_id) LEFT JOIN enrollments USING (offering_id)
    GROUP BY course_id
    UNION ALL
    SELECT own.step + 1, own.course_id, own.demand,
           0.15 * own.demand + 0.85 * coalesce(sum(dependant.score / ways), 0)
    FROM scored own
    LEFT JOIN edge ON edge.prereq_course_id = own.course_id
    LEFT JOIN scored dependant ON dependant.course_id = edge.course_id
    WHERE own.step < 20 GROUP BY own.step, own.course_id, own.demand
)
SELECT course_id, demand, score FROM scored WHERE step = 20
