SELECT DISTINCT change_id, student_id, course.course_code AS enrolled_course,
       needed.course_code AS missing_prereq
FROM ${valid_changes} change
JOIN course_offerings USING (offering_id)
JOIN courses course USING (course_id)
JOIN course_prerequisites USING (course_id)
JOIN courses needed ON needed.course_id = prereq_course_id
WHERE status = 'enrolled' AND NOT EXISTS (
    FROM ${passed_courses} passed
    WHERE passed.student_id = change.student_id AND passed.course_id = needed.course_id)
