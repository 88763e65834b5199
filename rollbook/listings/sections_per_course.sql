SELECT course_id, course_code, count(offering_id) AS sections, count(instructor_id) AS staffed
FROM courses LEFT JOIN course_offerings USING (course_id) GROUP BY ALL
