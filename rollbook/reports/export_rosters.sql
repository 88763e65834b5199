SELECT enrollment_id, term, course_code, offering_id,
       row_number() OVER (PARTITION BY offering_id ORDER BY last_name, first_name, enrollment_id)
           AS line_no,
       student_id, last_name, first_name, final_grade
FROM ${coursework} WHERE status IN ('enrolled', 'completed')
