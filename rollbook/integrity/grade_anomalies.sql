WITH flagged AS (
    SELECT enrollment_id, term_id, instructor_id,
           final_grade < 0 OR final_grade > 100 AS out_of_range,
           status = 'completed' AND final_grade IS NULL AS missing_grade,
           status IS DISTINCT FROM 'completed' AND final_grade IS NOT NULL AS stray_grade,
           status = 'enrolled' AND end_date < (SELECT max(start_date) FROM terms) AS left_open
    FROM enrollments LEFT JOIN course_offerings USING (offering_id) LEFT JOIN terms USING (term_id)
)
SELECT enrollment_id, problem, term_id, instructor_id
FROM flagged UNPIVOT (applies FOR problem IN (out_of_range, missing_grade, stray_grade, left_open))
WHERE applies
