SELECT *, (SELECT coalesce(max(offering_id), 0) FROM course_offerings)
              + row_number() OVER (ORDER BY load_id, local_id) AS offering_id
FROM (
    SELECT DISTINCT load_id, fields['offering_id']::BIGINT AS local_id FROM ${typed_records}
    WHERE table_name = 'course_offerings' AND local_id IS NOT NULL
)
