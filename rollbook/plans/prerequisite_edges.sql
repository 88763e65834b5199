-- The prerequisites whose two courses exist.
SELECT * FROM course_prerequisites
WHERE course_id IN (SELECT course_id FROM courses)
  AND prereq_course_id IN (SELECT course_id FROM courses)
