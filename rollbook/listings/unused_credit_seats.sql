SELECT offering_id,
       capacity - count(DISTINCT student_id) FILTER (status IN ('enrolled', 'completed')) AS seats_left,
       seats_left * credits AS unused_credits
FROM ${latest_offerings} JOIN courses USING (course_id) LEFT JOIN enrollments USING (offering_id)
GROUP BY offering_id, capacity, credits HAVING seats_left > 0
