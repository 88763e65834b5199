WITH work AS (
    SELECT *, CASE WHEN status IS DISTINCT FROM 'completed' OR final_grade IS NULL THEN NULL
                   WHEN final_grade >= 90 THEN 'A' WHEN final_grade >= 80 THEN 'B'
                   WHEN final_grade >= 70 THEN 'C' WHEN final_grade >= 60 THEN 'D'
                   ELSE 'F' END AS letter
    FROM ${coursework}
), listed AS (
    SELECT student_id,
           list(struct_pack(term, course_code, credits, status, final_grade, letter)
                ORDER BY start_date, term_id, course_code, enrollment_id) AS entries
    FROM work GROUP BY student_id
), earned AS (
    SELECT student_id, sum(credits) AS credits
    FROM (SELECT DISTINCT student_id, course_id, credits FROM work WHERE letter <> 'F')
    GROUP BY student_id
)
SELECT student_id, coalesce(entries, []) AS entries, coalesce(credits, 0)::BIGINT AS credits_earned
FROM students LEFT JOIN listed USING (student_id) LEFT JOIN earned USING (student_id)
