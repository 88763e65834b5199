SELECT offering_id, student_id,
       row_number() OVER (PARTITION BY offering_id ORDER BY first_enrollment_id)
           - greatest(capacity, 0) AS position,
       count(*) OVER (PARTITION BY offering_id) - greatest(capacity, 0) AS waitlist_length
FROM ${held_seats} QUALIFY position > 0
