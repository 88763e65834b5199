SELECT offering_id,
       ((2 * points + sign(points) * n) // (2 * n) * 0.01)::DECIMAL(5, 2) AS avg_grade
FROM (
    SELECT offering_id, count(*) AS n, sum(final_grade * 100)::BIGINT AS points
    FROM ${graded_work} GROUP BY offering_id
)
