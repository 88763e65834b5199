WITH scored AS (
    SELECT student_id, credits,
           len([edge FOR edge IN [60, 70, 80, 90] IF final_grade >= edge]) AS points
    FROM ${graded_work} JOIN students USING (student_id) JOIN courses USING (course_id)
    WHERE credits > 0
)
SELECT student_id,
       (sum(credits * (200 * points + 1)) // (2 * sum(credits)) * 0.01)::DECIMAL(3, 2) AS gpa
FROM scored GROUP BY student_id
