WITH newest AS ${newest_changes}
SELECT offering_id, student_id, status, final_grade, change_id, changed_at FROM newest
UNION ALL
SELECT offering_id, student_id, status, final_grade, NULL, NULL
FROM enrollments ANTI JOIN newest USING (offering_id, student_id)
WHERE offering_id IS NOT NULL AND student_id IS NOT NULL
QUALIFY enrollment_id = max(enrollment_id) OVER (PARTITION BY offering_id, student_id)
