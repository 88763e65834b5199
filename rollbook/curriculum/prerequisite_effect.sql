WITH result AS (
    SELECT student_id, course_id, start_date, (final_grade >= 60)::INT AS passed
    FROM ${graded_work} JOIN students USING (student_id) JOIN terms USING (term_id)
), judged AS (
    SELECT course_id, prereq_course_id, passed, EXISTS (
        FROM result earlier
        WHERE earlier.student_id = later.student_id AND earlier.course_id = prereq_course_id
          AND earlier.passed = 1 AND earlier.start_date < later.start_date) AS ready
    FROM course_prerequisites LEFT JOIN result later USING (course_id)
)
SELECT course_id, prereq_course_id,
       count(passed) FILTER (ready) AS prepared, count(passed) FILTER (NOT ready) AS unprepared,
       avg(passed) FILTER (ready) AS prepared_pass_rate,
       avg(passed) FILTER (NOT ready) AS unprepared_pass_rate
FROM judged GROUP BY ALL
