SELECT student_id, format('{} {} <{}>', first_name, last_name, trim(email, ' ')) AS addressee
FROM students
