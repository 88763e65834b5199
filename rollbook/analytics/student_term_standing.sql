WITH work AS (
    SELECT *, if(final_grade >= 60, credits, 0) AS passed, final_grade * credits AS points
    FROM ${coursework} WHERE status = 'completed' AND final_grade IS NOT NULL AND credits > 0
)
SELECT DISTINCT student_id, term_id,
       (sum(credits) OVER this_term)::BIGINT AS credits_graded,
       (sum(passed) OVER this_term)::BIGINT AS credits_passed,
       (sum(points) OVER this_term)::DOUBLE / sum(credits) OVER this_term AS term_avg,
       (sum(passed) OVER so_far)::BIGINT AS cumulative_credits,
       (sum(points) OVER so_far)::DOUBLE / sum(credits) OVER so_far AS cumulative_avg
FROM work
WINDOW this_term AS (PARTITION BY student_id, term_id),
       so_far AS (PARTITION BY student_id ORDER BY start_date, term_id)
