SELECT * FROM students SEMI JOIN ${held_seats} USING (student_id)
