SELECT * REPLACE (to_seconds(start_time)::TEXT AS start_time,
                  to_seconds(end_time)::TEXT AS end_time)
FROM schedule_sessions
