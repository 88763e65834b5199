WITH passed AS ${passed_courses}, edge AS (
    SELECT *, count(*) OVER (PARTITION BY course_id) AS prerequisites FROM course_prerequisites
), unlocked AS (
    SELECT student_id, edge.course_id, prerequisites
    FROM passed JOIN edge ON edge.prereq_course_id = passed.course_id
    GROUP BY student_id, edge.course_id, prerequisites HAVING count(*) = prerequisites
)
SELECT * FROM unlocked
SEMI JOIN students USING (student_id)
SEMI JOIN courses USING (course_id)
SEMI JOIN ${latest_offerings} USING (course_id)
ANTI JOIN passed USING (student_id, course_id)
ANTI JOIN ${held_seats} USING (student_id, course_id)
