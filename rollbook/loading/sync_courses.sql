WITH landed AS (
    SELECT *, 1 AS rank FROM load_rows UNION ALL SELECT *, 2 FROM catalogue_rows
), newest AS (
    WITH load_rows AS (
        SELECT row_number() OVER (ORDER BY rank, row_id) AS row_id, load_id, target_table, payload
        FROM landed
    )
    SELECT fields['course_code'] AS course_code, fields['title'] AS title,
           fields['credits']::INT AS credits
    FROM ${typed_records}
    WHERE course_code IS NOT NULL AND title IS NOT NULL AND credits BETWEEN 1 AND 10
    QUALIFY row_id = max(row_id) OVER (PARTITION BY course_code)
)
SELECT course_id, newest.*, courses.title AS old_title, courses.credits AS old_credits,
       'updated' AS outcome
FROM newest JOIN courses USING (course_code)
UNION ALL
SELECT (SELECT coalesce(max(course_id), 0) FROM courses) + row_number() OVER (ORDER BY course_code),
       *, NULL, NULL, 'inserted'
FROM newest ANTI JOIN courses USING (course_code)
