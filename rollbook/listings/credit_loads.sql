SELECT student_id, coalesce(sum(credits), 0)::BIGINT AS credits
FROM students LEFT JOIN (
    SELECT DISTINCT student_id, offering_id, credits
    FROM ${coursework} SEMI JOIN ${latest_term} USING (term_id)
    WHERE status IN ('enrolled', 'completed')
) USING (student_id)
GROUP BY student_id
