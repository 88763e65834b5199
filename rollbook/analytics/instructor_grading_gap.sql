WITH own AS (
    SELECT instructor_id, course_id, count(*) AS n, sum(final_grade * 100)::BIGINT AS points
    FROM ${graded_work} JOIN courses USING (course_id) JOIN instructors USING (instructor_id)
    GROUP BY ALL
), compared AS (
    SELECT own.*, sum(peer.n)::BIGINT AS m, sum(peer.points)::BIGINT AS theirs
    FROM own
    LEFT JOIN own peer ON peer.course_id = own.course_id AND peer.instructor_id <> own.instructor_id
    GROUP BY ALL
)
SELECT instructor_id, course_id, n AS graded,
       ((2 * points + sign(points) * n) // (2 * n) * 0.01)::DECIMAL(5, 2) AS own_avg,
       coalesce(m, 0) AS peer_graded,
       ((2 * theirs + sign(theirs) * m) // (2 * m) * 0.01)::DECIMAL(5, 2) AS peer_avg,
       own_avg - peer_avg AS gap
FROM compared
