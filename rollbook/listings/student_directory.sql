SELECT last_name, first_name, student_id,
       row_number() OVER (ORDER BY last_name, first_name, student_id) AS entry
FROM students
