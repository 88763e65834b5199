WITH totals AS (
    SELECT student_id, year(created_at)::INT AS intake_year, sum(credits)::BIGINT AS n,
           sum(final_grade * 100 * credits::BIGINT)::BIGINT AS points
    FROM ${graded_work} JOIN students USING (student_id) JOIN courses USING (course_id)
    WHERE credits > 0 AND created_at IS NOT NULL GROUP BY ALL
), average AS (
    SELECT student_id, intake_year,
           ((2 * points + sign(points) * n) // (2 * n) * 0.01)::DECIMAL(5, 2) AS avg_grade
    FROM totals
)
SELECT *, rank() OVER (PARTITION BY intake_year ORDER BY avg_grade DESC) AS class_rank,
       count(*) OVER (PARTITION BY intake_year) AS class_size
FROM average
