WITH line AS (
    SELECT DISTINCT term_plans.*, term_id, course_id,
           (SELECT count(*) FROM students
            WHERE student_id BETWEEN first_student_id AND last_student_id) AS cohort
    FROM term_plans LEFT JOIN terms ON name = term_name LEFT JOIN courses USING (course_code)
), edge AS (
    SELECT plan_id, named.course_id, courses.course_id AS prereq_course_id
    FROM (SELECT plan_id, course_id, unnest(prereq_codes) AS course_code FROM line) named
    LEFT JOIN courses USING (course_code)
), judged AS (
    SELECT plan_id, cohort, nullif(concat_ws(',',
        if(term_name IS NOT NULL AND term_id IS NULL, 'term', NULL),
        if(course_code IS NOT NULL AND course_id IS NULL, 'course', NULL),
        if(capacity <= 0, 'capacity', NULL),
        if(plan_id IN (SELECT plan_id FROM edge WHERE coalesce(course_id = prereq_course_id, true)),
           'prerequisite', NULL),
        if(cohort > 0 AND status NOT IN ('enrolled', 'completed', 'dropped'), 'status', NULL)
    ), '') AS reasons
    FROM line
), first_writer AS (
    SELECT min(plan_id) AS writer
    FROM edge JOIN judged USING (plan_id)
    ANTI JOIN course_prerequisites USING (course_id, prereq_course_id)
    WHERE reasons IS NULL
    GROUP BY course_id, prereq_course_id
)
SELECT plan_id, reasons,
       (SELECT coalesce(max(offering_id), 0) FROM course_offerings)
           + row_number() OVER (ORDER BY plan_id) AS offering_id,
       (SELECT count(*) FROM first_writer WHERE writer = plan_id) AS edges_added,
       cohort AS enrollments_added
FROM judged WHERE reasons IS NULL
UNION ALL
SELECT plan_id, reasons, NULL, 0, 0 FROM judged WHERE reasons IS NOT NULL
