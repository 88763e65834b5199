SELECT enrollment_id, term, course_code, email, status, final_grade FROM ${coursework}
