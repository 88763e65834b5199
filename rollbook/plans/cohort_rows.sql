-- Each plan line with every stored offering and existing student that it names.
SELECT plan_id, offering_id, student_id, status, final_grade
FROM (SELECT DISTINCT * FROM term_plans) line
JOIN courses USING (course_code)
JOIN terms ON terms.name = line.term_name
JOIN course_offerings USING (course_id, term_id)
JOIN students ON student_id BETWEEN first_student_id AND last_student_id
