SELECT n AS student_id, format('Student{}', n) AS first_name, 'Test' AS last_name,
       format('student{}@example.com', n) AS email, TIMESTAMP '2025-07-01' AS created_at
FROM (SELECT row_number() OVER () AS n FROM students)
