WITH spaced AS (
    SELECT *,
           changed_at - lag(changed_at) OVER (PARTITION BY student_id ORDER BY changed_at) AS quiet
    FROM (SELECT DISTINCT * FROM enrollment_changes)
    WHERE student_id IS NOT NULL AND status IN ('enrolled', 'dropped')
), numbered AS (
    SELECT *, count(*) FILTER (quiet > INTERVAL 30 MINUTES)
        OVER (PARTITION BY student_id ORDER BY changed_at) AS visit
    FROM spaced
)
SELECT student_id, min(changed_at) AS first_at, max(changed_at) AS last_at,
       count(*) FILTER (status = 'enrolled') AS registrations,
       count(*) FILTER (status = 'dropped') AS drops
FROM numbered GROUP BY student_id, visit
