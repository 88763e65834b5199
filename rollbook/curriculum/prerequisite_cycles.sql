WITH reach AS ${prerequisite_reach}
SELECT course_id, min(prereq_course_id) AS group_id, count(*) AS group_size
FROM (FROM reach INTERSECT SELECT prereq_course_id, course_id FROM reach)
GROUP BY course_id
