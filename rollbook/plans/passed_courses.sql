-- Each student and course with a pass in any term.
SELECT DISTINCT student_id, course_id FROM ${graded_work} WHERE final_grade >= 60
