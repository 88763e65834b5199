SELECT row_number() OVER (ORDER BY later, offering_id) AS session_id, offering_id,
       if(offering_id % 2 = 0, 2, 4) + later AS day_of_week,
       if(offering_id % 3 = 0, 36000, 50400) AS start_time, start_time + 5400 AS end_time
FROM course_offerings, (VALUES (0), (1)) meeting(later)
