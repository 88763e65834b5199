SELECT offering_id, instructor_id, full_name
FROM ${latest_offerings} LEFT JOIN instructors USING (instructor_id)
