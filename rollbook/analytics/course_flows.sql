WITH choice AS (
    SELECT *, dense_rank() OVER (PARTITION BY student_id ORDER BY start_date, term_id) AS step
    FROM ${course_choices}
)
SELECT a.course_id AS from_course_id, b.course_id AS to_course_id,
       count(DISTINCT a.student_id) AS movers,
       movers / sum(movers) OVER (PARTITION BY a.course_id) AS share
FROM choice a JOIN choice b ON b.student_id = a.student_id AND b.step = a.step + 1
GROUP BY a.course_id, b.course_id
