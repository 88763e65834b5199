-- The newest valid change of each seat.
SELECT * FROM ${valid_changes}
QUALIFY row_number()
    OVER (PARTITION BY offering_id, student_id ORDER BY changed_at DESC, change_id DESC) = 1
