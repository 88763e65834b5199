WITH offering AS (
    SELECT offering_id, capacity, name AS term, regexp_extract(course_code, '^[A-Za-z]*') AS subject
    FROM course_offerings JOIN terms USING (term_id) JOIN courses USING (course_id)
    WHERE capacity > 0
), levelled AS (
    SELECT *, 'subject' AS level FROM offering
    UNION ALL SELECT offering_id, capacity, term, '*', 'term' FROM offering
    UNION ALL SELECT offering_id, capacity, '*', '*', 'all' FROM offering
), supply AS (
    SELECT level, term, subject, count(*) AS offerings, sum(capacity)::BIGINT AS seats
    FROM levelled GROUP BY ALL
), uptake AS (
    SELECT level, term, subject, count(enrollment_id) AS taken,
           count(DISTINCT student_id) AS headcount
    FROM levelled
    LEFT JOIN (FROM enrollments WHERE status IN ('enrolled', 'completed')) USING (offering_id)
    GROUP BY ALL
)
SELECT *, taken / seats AS utilization FROM supply JOIN uptake USING (level, term, subject)
