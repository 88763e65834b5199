WITH work AS (
    SELECT * FROM enrollments
    JOIN students USING (student_id)
    JOIN course_offerings USING (offering_id)
    JOIN terms USING (term_id)
)
SELECT work.enrollment_id, work.student_id, prereq_course_id,
       CASE WHEN max(tried.final_grade) >= 60 THEN 'passed_late'
            WHEN max(tried.final_grade) < 60 THEN 'failed' ELSE 'not_completed' END AS finding
FROM work JOIN course_prerequisites USING (course_id)
LEFT JOIN (FROM work WHERE status = 'completed') tried
    ON tried.student_id = work.student_id AND tried.course_id = prereq_course_id
WHERE work.status IN ('enrolled', 'completed')
GROUP BY ALL
HAVING count(*) FILTER (tried.final_grade >= 60 AND tried.end_date < work.start_date) = 0
