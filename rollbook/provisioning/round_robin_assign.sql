WITH queued AS (
    SELECT offering_id, term_id, course_code,
           row_number() OVER (PARTITION BY term_id ORDER BY course_code, offering_id) AS position
    FROM course_offerings JOIN terms USING (term_id) JOIN courses USING (course_id)
)
SELECT queued.*, staff[(position - 1) % len(staff) + 1] AS instructor_id
FROM queued, (SELECT list(instructor_id ORDER BY instructor_id) AS staff FROM instructors)
