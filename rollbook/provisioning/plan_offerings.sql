WITH planned AS (
    SELECT term_id, course_id, course_code,
           coalesce(arg_max(capacity, plan_id) FILTER (capacity > 0), 25) AS capacity
    FROM term_plans JOIN courses USING (course_code) LEFT JOIN terms ON name = term_name
    GROUP BY ALL
)
SELECT (SELECT coalesce(max(offering_id), 0) FROM course_offerings)
           + row_number() OVER (ORDER BY term_id NULLS LAST, course_code) AS offering_id,
       course_id, term_id, (SELECT min(instructor_id) FROM instructors) AS instructor_id, capacity
FROM planned WHERE EXISTS (FROM instructors)
