SELECT offering_id, credits, sum(greatest(end_time - start_time, 0)) / 3600 AS weekly_hours
FROM course_offerings JOIN courses USING (course_id)
LEFT JOIN (SELECT DISTINCT * EXCLUDE (session_id) FROM schedule_sessions) USING (offering_id)
GROUP BY ALL
