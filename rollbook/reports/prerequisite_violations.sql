SELECT term, student_id, first_name, last_name, email,
       taken.course_code AS enrolled_course, taken.title AS enrolled_course_title,
       needed.course_code AS missing_prereq, needed.title AS missing_prereq_title
FROM ${coursework} taken
SEMI JOIN ${latest_term} USING (term_id)
JOIN course_prerequisites USING (course_id)
JOIN courses needed ON needed.course_id = prereq_course_id
WHERE status IN ('enrolled', 'completed') AND NOT EXISTS (
    SELECT 1 FROM ${passed_courses} passed
    WHERE passed.student_id = taken.student_id AND passed.course_id = needed.course_id)
