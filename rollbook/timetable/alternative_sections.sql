WITH seat AS ${held_seats}, section AS (
    SELECT course_id, offering_id AS alternative_id,
           capacity - count(*) FILTER (status = 'enrolled') AS seats_left
    FROM ${latest_offerings} LEFT JOIN enrollments USING (offering_id)
    GROUP BY course_id, offering_id, capacity
), idea AS (
    SELECT student_id, offering_id, alternative_id, seats_left
    FROM seat SEMI JOIN ${seat_clashes} USING (student_id, offering_id)
    JOIN section USING (course_id)
    WHERE seats_left > 0
)
SELECT * FROM idea
EXCEPT
SELECT idea.* FROM idea JOIN seat USING (student_id) WHERE seat.offering_id = alternative_id
EXCEPT
SELECT idea.* FROM idea JOIN seat USING (student_id)
JOIN schedule_sessions held ON held.offering_id = seat.offering_id
JOIN schedule_sessions new ON new.offering_id = alternative_id
WHERE seat.offering_id <> idea.offering_id AND held.day_of_week - new.day_of_week = 0
  AND greatest(held.start_time - new.end_time, new.start_time - held.end_time) < 0
