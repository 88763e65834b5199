WITH change AS ${valid_changes}, overwrite AS (
    SELECT * FROM change WHERE status <> 'enrolled'
    QUALIFY change_id = max(change_id) OVER (PARTITION BY offering_id, student_id)
), opener AS (
    SELECT * FROM change ANTI JOIN enrollments USING (offering_id, student_id)
    QUALIFY change_id = min(change_id) OVER (PARTITION BY offering_id, student_id)
), grown AS (
    SELECT *, false AS is_new FROM enrollments
    UNION ALL
    SELECT (SELECT coalesce(max(enrollment_id), 0) FROM enrollments)
               + row_number() OVER (ORDER BY change_id),
           offering_id, student_id, status, final_grade, true
    FROM opener
)
SELECT enrollment_id, offering_id, student_id,
       if(change_id IS NULL, grown.status, overwrite.status) AS status,
       if(change_id IS NULL, grown.final_grade, overwrite.final_grade) AS final_grade,
       CASE WHEN is_new THEN 'inserted' WHEN change_id IS NULL THEN 'kept' ELSE 'updated' END
           AS outcome
FROM grown LEFT JOIN overwrite USING (offering_id, student_id)
