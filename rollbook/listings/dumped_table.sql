SELECT row_id, load_id, fields['enrollment_id']::BIGINT AS enrollment_id,
       fields['offering_id']::BIGINT AS offering_id, fields['student_id']::BIGINT AS student_id,
       fields['status'] AS status, fields['final_grade']::DECIMAL(5, 2) AS final_grade
FROM ${typed_records} WHERE table_name = 'enrollments'
