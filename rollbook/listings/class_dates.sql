WITH term_day AS (
    SELECT term_id,
           unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS class_date
    FROM terms
)
SELECT session_id, class_date
FROM schedule_sessions JOIN course_offerings USING (offering_id) JOIN term_day USING (term_id)
WHERE isodow(class_date) = day_of_week
