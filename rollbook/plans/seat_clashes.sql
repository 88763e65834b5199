-- Overlapping sessions of two seats of one student, in both orders.
WITH meeting AS (SELECT * FROM ${held_seats} JOIN schedule_sessions USING (offering_id))
SELECT student_id, a.offering_id, b.offering_id AS other_id, a.session_id,
       b.session_id AS other_session_id
FROM meeting a JOIN meeting b USING (student_id, day_of_week)
WHERE a.offering_id <> b.offering_id AND a.start_time < b.end_time AND b.start_time < a.end_time
