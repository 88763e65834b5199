WITH newest AS ${newest_changes}, seat AS (
    SELECT offering_id, student_id FROM newest WHERE status = 'enrolled'
    UNION ALL
    SELECT offering_id, student_id
    FROM ${held_seats} ANTI JOIN newest USING (offering_id, student_id)
)
SELECT offering_id, capacity, count(student_id) AS enrolled_now,
       capacity - enrolled_now AS seats_left,
       CASE WHEN seats_left > 2 THEN 'OK' WHEN seats_left > 0 THEN 'NEAR CAPACITY'
            ELSE 'AT/OVER CAPACITY' END AS capacity_status
FROM ${latest_offerings} LEFT JOIN seat USING (offering_id) GROUP BY offering_id, capacity
