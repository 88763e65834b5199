WITH RECURSIVE edge(missing_course_id, onward) AS ${prerequisite_edges},
passed(student_id, missing_course_id) AS ${passed_courses},
gap(student_id, course_id, missing_course_id, hops)
USING KEY (student_id, course_id, missing_course_id) AS (
    SELECT student_id, course_id, course_id, 0
    FROM ${course_choices} SEMI JOIN ${latest_term} USING (term_id)
    UNION ALL
    SELECT step.* FROM (
        SELECT DISTINCT student_id, course_id, onward AS missing_course_id, hops + 1
        FROM gap JOIN edge USING (missing_course_id)
    ) step
    ANTI JOIN passed USING (student_id, missing_course_id)
    ANTI JOIN (FROM recurring.gap WHERE hops > 0) USING (student_id, course_id, missing_course_id)
)
SELECT * FROM gap WHERE hops > 0
