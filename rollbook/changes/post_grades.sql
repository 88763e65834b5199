WITH posting AS ${grade_postings}
SELECT enrollment_id, offering_id, student_id, posting.status, posting.final_grade,
       stored.status AS old_status, stored.final_grade AS old_grade, 'updated' AS outcome
FROM posting JOIN enrollments stored USING (offering_id, student_id)
UNION ALL
SELECT (SELECT coalesce(max(enrollment_id), 0) FROM enrollments)
           + row_number() OVER (ORDER BY offering_id, student_id),
       offering_id, student_id, status, final_grade, NULL, NULL, 'inserted'
FROM posting ANTI JOIN enrollments USING (offering_id, student_id)
