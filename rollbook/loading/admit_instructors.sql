WITH newcomer AS (
    SELECT row_id, fields['full_name'] AS full_name, fields['email'] AS email
    FROM ${typed_records}
    WHERE table_name = 'instructors' AND full_name IS NOT NULL AND email IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY email)
)
SELECT (SELECT coalesce(max(instructor_id), 0) FROM instructors)
           + row_number() OVER (ORDER BY row_id) AS instructor_id,
       full_name, email
FROM newcomer ANTI JOIN instructors USING (email)
