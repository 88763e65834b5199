WITH meeting AS (FROM course_offerings JOIN schedule_sessions USING (offering_id)),
wanted AS MATERIALIZED (FROM enrollment_changes JOIN meeting USING (offering_id)),
held AS MATERIALIZED (FROM enrollments JOIN meeting USING (offering_id))
SELECT change_id, student_id, wanted.offering_id, held.offering_id AS held_offering_id,
       count(DISTINCT day_of_week) AS clash_days
FROM wanted JOIN held USING (student_id, term_id, day_of_week, status)
WHERE status = 'enrolled' AND wanted.offering_id <> held.offering_id
  AND wanted.start_time < held.end_time AND held.start_time < wanted.end_time
GROUP BY ALL
