WITH meeting AS (
    FROM schedule_sessions SEMI JOIN course_offerings USING (offering_id)
    WHERE start_time < end_time
)
SELECT DISTINCT offering_id, day_of_week, a.start_time, a.end_time, count(*) AS other_sessions
FROM meeting a JOIN meeting b USING (offering_id, day_of_week)
WHERE a.session_id <> b.session_id AND a.start_time < b.end_time AND b.start_time < a.end_time
GROUP BY a.session_id, offering_id, day_of_week, a.start_time, a.end_time
