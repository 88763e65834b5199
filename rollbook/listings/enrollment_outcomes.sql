SELECT enrollment_id, CASE status
    WHEN 'enrolled' THEN 'in progress'
    WHEN 'dropped' THEN 'withdrawn'
    WHEN 'completed' THEN CASE final_grade < 60
        WHEN true THEN 'failed' WHEN false THEN 'passed' ELSE 'awaiting grade' END
    ELSE 'unknown'
END AS outcome
FROM enrollments
