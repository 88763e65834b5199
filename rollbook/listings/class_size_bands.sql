SELECT term, count(*) FILTER (n < 10) AS under_10,
       count(*) FILTER (n BETWEEN 10 AND 19) AS under_20,
       count(*) FILTER (n BETWEEN 20 AND 49) AS under_50,
       count(*) FILTER (n BETWEEN 50 AND 99) AS under_100, count(*) FILTER (n > 99) AS from_100
FROM (
    SELECT name AS term, offering_id, count(enrollment_id) AS n
    FROM course_offerings JOIN terms USING (term_id) LEFT JOIN enrollments USING (offering_id)
    GROUP BY ALL
)
GROUP BY term
