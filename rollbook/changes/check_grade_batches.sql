WITH posting AS (
    SELECT offering_id, received_at::DATE AS received_on, student_id,
           count(*) OVER (PARTITION BY offering_id, received_at::DATE, student_id) > 1 AS repeated,
           NOT EXISTS (FROM students s WHERE s.student_id = c.student_id) AS is_unknown,
           EXISTS (FROM enrollments e
                   WHERE e.student_id = c.student_id AND e.offering_id = c.offering_id) AS is_stored
    FROM (SELECT DISTINCT * FROM enrollment_changes) c
    WHERE status = 'completed' AND offering_id IS NOT NULL
), upload AS (
    SELECT offering_id, received_on, count(*) AS postings,
           count(DISTINCT student_id) FILTER (repeated) AS repeated_students,
           count(DISTINCT student_id) FILTER (is_unknown) AS unknown_students,
           repeated_students + unknown_students = 0
               AND offering_id IN (SELECT offering_id FROM course_offerings) AS accepted,
           count(*) FILTER (is_stored) AS stored
    FROM posting GROUP BY offering_id, received_on
)
SELECT * EXCLUDE (stored), if(accepted, stored, 0) AS updates,
       if(accepted, postings - stored, 0) AS inserts
FROM upload
