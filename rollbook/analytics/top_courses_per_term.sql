WITH counted AS (
    SELECT name AS term, course_code,
           count(DISTINCT student_id) FILTER (status IN ('enrolled', 'completed')) AS headcount
    FROM course_offerings
    JOIN terms USING (term_id)
    JOIN courses USING (course_id)
    LEFT JOIN enrollments USING (offering_id)
    GROUP BY ALL
)
SELECT term,
       row_number() OVER (PARTITION BY term ORDER BY headcount DESC, course_code)::INT AS position,
       course_code, headcount
FROM counted QUALIFY position <= 10
