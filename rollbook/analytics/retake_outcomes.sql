WITH taker AS (
    SELECT course_id, list(final_grade ORDER BY start_date, term_id, enrollment_id) AS grades
    FROM ${coursework} WHERE status = 'completed' AND final_grade IS NOT NULL
    GROUP BY course_id, student_id
), course AS (
    SELECT course_id, count(*) AS attempted, count(*) FILTER (grades[1] < 60) AS failed_first,
           count(grades[2]) FILTER (grades[1] < 60) AS retook,
           count(*) FILTER (grades[1] < 60 AND list_max(grades) >= 60) AS recovered,
           (sum((grades[2] - grades[1]) * 100) FILTER (grades[1] < 60))::BIGINT AS gain
    FROM taker GROUP BY course_id
)
SELECT * EXCLUDE (gain),
       ((2 * gain + sign(gain) * retook) // nullif(2 * retook, 0) * 0.01)::DECIMAL(7, 2)
           AS mean_gain
FROM course
