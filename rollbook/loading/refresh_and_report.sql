WITH sound AS (
    SELECT * FROM ${typed_records} ANTI JOIN ${load_faults} USING (load_id)
), term AS (
    SELECT load_id, fields['term_id'] AS term_id, fields['name'] AS term
    FROM sound WHERE table_name = 'terms'
    QUALIFY row_number() OVER (
        PARTITION BY load_id ORDER BY fields['start_date'] DESC, fields['term_id']::BIGINT DESC) = 1
), offering AS (
    SELECT load_id, fields['offering_id'] AS offering_id, fields['term_id'] AS term_id,
           fields['course_id'] AS course_id
    FROM sound WHERE table_name = 'course_offerings'
), course AS (
    SELECT load_id, fields['course_id'] AS course_id, fields['course_code'] AS course_code,
           fields['title'] AS title
    FROM sound WHERE table_name = 'courses'
), enrollment AS (
    SELECT load_id, row_id, fields['offering_id'] AS offering_id, fields['status'] AS status
    FROM sound WHERE table_name = 'enrollments'
)
SELECT load_id, term, course_code, title, count(row_id) AS total_enrollments,
       count(CASE status WHEN 'enrolled' THEN 1 END) AS currently_enrolled,
       count(CASE status WHEN 'completed' THEN 1 END) AS completed,
       count(CASE status WHEN 'dropped' THEN 1 END) AS dropped
FROM term
JOIN offering USING (load_id, term_id)
JOIN course USING (load_id, course_id)
LEFT JOIN enrollment USING (load_id, offering_id)
GROUP BY ALL
