WITH marked AS (
    SELECT *, status IS DISTINCT FROM lag(status) OVER seat
           OR final_grade IS DISTINCT FROM lag(final_grade) OVER seat AS opens
    FROM ${valid_changes}
    WINDOW seat AS (PARTITION BY offering_id, student_id ORDER BY changed_at, change_id)
), numbered AS (
    SELECT *, sum(opens::INT)
        OVER (PARTITION BY offering_id, student_id ORDER BY changed_at, change_id)::INT AS version
    FROM marked
)
SELECT offering_id, student_id, version, status, final_grade, min(changed_at) AS valid_from,
       lead(min(changed_at)) OVER (PARTITION BY offering_id, student_id ORDER BY version)
           AS valid_to,
       count(*) AS changes
FROM numbered GROUP BY offering_id, student_id, version, status, final_grade
