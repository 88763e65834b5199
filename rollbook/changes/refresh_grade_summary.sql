WITH updated AS (
    SELECT offering_id, coalesce(posting.status, stored.status) AS status,
           if(change_id IS NULL, stored.final_grade, posting.final_grade) AS grade
    FROM enrollments stored FULL JOIN ${grade_postings} posting USING (offering_id, student_id)
)
SELECT offering_id, count(earlier) AS graded_before, count(grade) AS graded,
       count(*) FILTER (grade >= 60) AS passes,
       coalesce(sum(grade), 0)::DECIMAL(20, 2) AS grade_sum
FROM (
    SELECT offering_id, final_grade AS earlier FROM ${graded_work}
    UNION ALL BY NAME
    SELECT offering_id, grade FROM updated SEMI JOIN course_offerings USING (offering_id)
    WHERE status = 'completed' AND grade IS NOT NULL
)
GROUP BY offering_id
