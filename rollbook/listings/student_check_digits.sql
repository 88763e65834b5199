SELECT student_id, (98 - abs(student_id::HUGEINT) * 100 % 97)::INT AS check_digits FROM students
