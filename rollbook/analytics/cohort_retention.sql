WITH term AS (
    SELECT term_id, row_number() OVER (ORDER BY start_date, term_id) AS place FROM terms
), student AS (
    SELECT arg_min(term_id, place) AS cohort_term_id, min(place) AS joined, max(place) AS last_seen,
           list(place) AS places
    FROM enrollments
    JOIN students USING (student_id)
    JOIN course_offerings USING (offering_id)
    JOIN term USING (term_id)
    WHERE status IN ('enrolled', 'completed') GROUP BY student_id
)
SELECT cohort_term_id, term_id, count(*) AS cohort_size,
       count(*) FILTER (place IN places) AS active,
       count(*) FILTER (place NOT IN places AND place < last_seen) AS paused,
       active / cohort_size AS retention
FROM student JOIN term ON place >= joined GROUP BY cohort_term_id, term_id
