SELECT offering_id AS offering_1, other_id AS offering_2,
       count(DISTINCT student_id) AS students_affected,
       count(DISTINCT (session_id, other_session_id)) AS session_pairs
FROM ${seat_clashes} WHERE offering_id < other_id GROUP BY ALL
