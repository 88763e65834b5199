SELECT (SELECT max(offering_id) FROM course_offerings)
           + row_number() OVER (ORDER BY original.offering_id) AS offering_id,
       course_id, NULL::BIGINT AS term_id, instructor_id, capacity,
       original.offering_id AS copied_from
FROM ${latest_offerings} original
