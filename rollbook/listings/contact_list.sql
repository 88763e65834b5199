SELECT 'student' AS role, student_id AS person_id, email FROM students
UNION ALL SELECT 'instructor', instructor_id, email FROM instructors
