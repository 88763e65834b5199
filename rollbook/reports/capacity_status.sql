SELECT term, course_code, title, full_name AS instructor, capacity, enrolled_now,
       capacity - enrolled_now AS seats_left,
       CASE WHEN seats_left > 2 THEN 'OK' WHEN seats_left > 0 THEN 'NEAR CAPACITY'
            ELSE 'AT/OVER CAPACITY' END AS capacity_status
FROM ${latest_offerings} o
JOIN courses USING (course_id)
JOIN instructors USING (instructor_id),
LATERAL (SELECT count(*) AS enrolled_now FROM enrollments e
         WHERE e.offering_id = o.offering_id AND status = 'enrolled')
