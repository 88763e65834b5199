WITH judged AS (
    SELECT change_id, concat_ws(',',
        if(c.offering_id IS NULL, 'null_offering', NULL),
        if(c.offering_id IS NOT NULL AND o.offering_id IS NULL, 'unknown_offering', NULL),
        if(c.student_id IS NULL, 'null_student', NULL),
        if(c.student_id IS NOT NULL AND s.student_id IS NULL, 'unknown_student', NULL),
        if(status IN ('enrolled', 'completed', 'dropped'), NULL, 'bad_status')) AS reasons
    FROM enrollment_changes c
    LEFT JOIN course_offerings o ON o.offering_id = c.offering_id
    LEFT JOIN students s ON s.student_id = c.student_id
)
SELECT change_id, reasons, count(*) AS deliveries FROM judged WHERE reasons <> '' GROUP BY ALL
