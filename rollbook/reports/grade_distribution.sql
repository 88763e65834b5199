WITH per_course AS (
    SELECT course_code, title, list(final_grade) AS grades, count(*) AS n,
           sum(final_grade * 100)::BIGINT AS points, count(*) FILTER (final_grade >= 60) AS passes
    FROM ${graded_work} JOIN courses USING (course_id) SEMI JOIN ${latest_term} USING (term_id)
    GROUP BY ALL
)
SELECT course_code, title, n AS completed_count,
       ((20000 * passes + n) // (2 * n) * 0.01)::DECIMAL(5, 2) AS pass_rate_pct,
       len([g FOR g IN grades IF g >= 90]) AS a_90_100,
       len([g FOR g IN grades IF g BETWEEN 80 AND 89.99]) AS b_80_89,
       len([g FOR g IN grades IF g BETWEEN 70 AND 79.99]) AS c_70_79,
       len([g FOR g IN grades IF g BETWEEN 60 AND 69.99]) AS d_60_69,
       n - passes AS f_below_60,
       ((2 * points + sign(points) * n) // (2 * n) * 0.01)::DECIMAL(5, 2) AS avg_grade
FROM per_course
