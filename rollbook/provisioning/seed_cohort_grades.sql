SELECT DISTINCT offering_id, student_id,
       if(term_id = (SELECT term_id FROM ${latest_term}), 55 + student_id % 45, 70 + student_id % 25)
           ::DECIMAL(5, 2) AS final_grade,
       if(enrollment_id IS NULL, 'inserted', 'updated') AS outcome
FROM ${cohort_rows} cohort
JOIN course_offerings USING (offering_id)
LEFT JOIN enrollments USING (offering_id, student_id)
WHERE cohort.status = 'completed'
