WITH person AS (
    SELECT student_id, min(student_id) OVER (PARTITION BY translate(
        trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS survivor
    FROM students
), moved AS (
    SELECT * EXCLUDE (student_id), student_id AS old_id, coalesce(survivor, student_id) AS new_id
    FROM enrollments LEFT JOIN person USING (student_id)
), judged AS (
    SELECT *, if(offering_id IS NULL OR new_id IS NULL, enrollment_id, first(enrollment_id) OVER (
        PARTITION BY offering_id, new_id
        ORDER BY status IS DISTINCT FROM 'completed', final_grade DESC NULLS LAST, enrollment_id
    )) AS kept
    FROM moved
)
SELECT enrollment_id, old_id AS old_student_id, new_id AS student_id,
       if(kept = enrollment_id, 'moved', 'removed') AS action, kept AS kept_enrollment_id
FROM judged WHERE kept <> enrollment_id OR old_id <> new_id
