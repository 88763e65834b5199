WITH meeting AS (
    SELECT * FROM schedule_sessions
    JOIN course_offerings USING (offering_id)
    JOIN terms USING (term_id)
    JOIN instructors USING (instructor_id)
    WHERE start_time < end_time
)
SELECT a.session_id AS session_1, b.session_id AS session_2, instructor_id, day_of_week,
       least(a.end_time, b.end_time) - greatest(a.start_time, b.start_time) AS overlap_seconds
FROM meeting a JOIN meeting b USING (instructor_id, day_of_week)
WHERE a.session_id < b.session_id AND a.offering_id <> b.offering_id AND overlap_seconds > 0
  AND (a.term_id = b.term_id OR (a.start_date <= b.end_date AND b.start_date <= a.end_date))
