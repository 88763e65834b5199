SELECT course.course_code, course.title, needed.course_code AS prereq_code,
       needed.title AS prereq_title
FROM course_prerequisites
JOIN courses course USING (course_id) JOIN courses needed ON needed.course_id = prereq_course_id
