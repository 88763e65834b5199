WITH admitted AS (
    SELECT * FROM (SELECT DISTINCT * FROM enrollment_changes)
    ANTI JOIN enrollments USING (offering_id, student_id)
    WHERE status = 'enrolled'
      AND (student_id IS NULL OR student_id IN (SELECT student_id FROM students))
      AND (offering_id IS NULL OR offering_id IN (SELECT offering_id FROM course_offerings))
    QUALIFY student_id IS NULL OR offering_id IS NULL
         OR change_id = min(change_id) OVER (PARTITION BY offering_id, student_id)
)
SELECT (SELECT coalesce(max(enrollment_id), 0) FROM enrollments)
           + row_number() OVER (ORDER BY change_id) AS enrollment_id,
       offering_id, student_id, status, final_grade, change_id
FROM admitted
