SELECT course_id, term_id, count(enrollment_id) AS total_enrollments,
       total_enrollments - lag(total_enrollments) OVER history AS net_change,
       avg(total_enrollments) OVER (history ROWS 2 PRECEDING) AS moving_avg
FROM course_offerings
JOIN terms USING (term_id) JOIN courses USING (course_id) LEFT JOIN enrollments USING (offering_id)
GROUP BY course_id, term_id, start_date
WINDOW history AS (PARTITION BY course_id ORDER BY start_date, term_id)
