SELECT day::INT AS day_of_week, slot::INT AS slot_start, count(DISTINCT session_id) AS sessions,
       count(DISTINCT student_id) AS headcount
FROM range(1, 8) days(day) CROSS JOIN range(0, 86400, 1800) slots(slot)
LEFT JOIN (
    FROM schedule_sessions SEMI JOIN ${latest_offerings} USING (offering_id)
    WHERE start_time < end_time
) s ON s.day_of_week = day AND start_time < slot + 1800 AND end_time > slot
LEFT JOIN (FROM enrollments WHERE status = 'enrolled') USING (offering_id)
GROUP BY day, slot
