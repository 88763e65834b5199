WITH line AS (
    SELECT DISTINCT term_plans.*, term_id
    FROM term_plans JOIN courses USING (course_code) JOIN terms ON name = term_name
), offering AS (
    SELECT row_number() OVER (ORDER BY term_id, course_code) AS offering_id, term_id, course_code,
           row_number() OVER (PARTITION BY term_id ORDER BY course_code) - 1 AS turn,
           coalesce(arg_max(capacity, plan_id) FILTER (capacity > 0), 22) AS capacity
    FROM line GROUP BY term_id, course_code
), seat AS (
    SELECT term_id, course_code, status, final_grade
    FROM line JOIN students ON student_id BETWEEN first_student_id AND last_student_id
    WHERE status IN ('enrolled', 'completed')
    QUALIFY row_number() OVER (
        PARTITION BY term_id, course_code, student_id ORDER BY status, plan_id DESC) = 1
), roll AS (
    SELECT offering.*, count(*) FILTER (status = 'enrolled') AS enrolled,
           count(*) FILTER (status = 'completed') AS completed,
           coalesce(sum(final_grade) FILTER (status = 'completed'), 0)::DECIMAL(20, 2) AS grade_sum
    FROM offering LEFT JOIN seat USING (term_id, course_code) GROUP BY ALL
)
SELECT offering_id, term_id, course_code, staff[turn % len(staff) + 1] AS instructor_id, capacity,
       if(offering_id % 2 = 0, 2, 4) AS day_1, day_1 + 1 AS day_2,
       if(offering_id % 3 = 0, 36000, 50400) AS start_time, enrolled, completed, grade_sum
FROM roll, (SELECT list(instructor_id ORDER BY instructor_id) AS staff FROM instructors)
