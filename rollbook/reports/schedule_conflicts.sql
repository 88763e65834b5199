WITH meeting AS (
    SELECT *, to_seconds(start_time)::TEXT AS starts, to_seconds(end_time)::TEXT AS ends
    FROM ${coursework}
    SEMI JOIN ${latest_term} USING (term_id)
    JOIN schedule_sessions USING (offering_id)
    WHERE status = 'enrolled'
)
SELECT a.term, student_id, a.first_name, a.last_name, a.email, day_of_week,
       a.course_code AS course_1, b.course_code AS course_2,
       a.starts AS start_1, a.ends AS end_1, b.starts AS start_2, b.ends AS end_2
FROM meeting a JOIN meeting b USING (student_id, day_of_week)
WHERE a.offering_id < b.offering_id AND a.start_time < b.end_time AND b.start_time < a.end_time
