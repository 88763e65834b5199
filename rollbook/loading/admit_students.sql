WITH candidate AS (
    SELECT row_id, fields['first_name'] AS first_name, fields['last_name'] AS last_name,
           fields['email'] AS email,
           if(outcome = 'omitted', '2025-07-01', typed_value)::TIMESTAMP AS created_at
    FROM ${typed_records} JOIN ${dump_fields} USING (row_id)
    WHERE column_name = 'created_at'
), newcomer AS (
    SELECT * FROM candidate ANTI JOIN students USING (email)
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY email)
)
SELECT *, NULL::BIGINT AS row_id FROM students
UNION ALL
SELECT (SELECT coalesce(max(student_id), 0) FROM students) + row_number() OVER (ORDER BY row_id),
       first_name, last_name, email, created_at, row_id
FROM newcomer
