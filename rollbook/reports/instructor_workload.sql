SELECT term, full_name AS instructor, count(*) AS offerings_taught,
       sum(credits)::BIGINT AS total_credit_hours,
       sum((SELECT count(*) FROM schedule_sessions s WHERE s.offering_id = o.offering_id))::BIGINT
           AS total_sessions
FROM ${latest_offerings} o JOIN courses USING (course_id) JOIN instructors USING (instructor_id)
GROUP BY term, full_name
