WITH change AS ${valid_changes}, seat AS (
    SELECT offering_id, change_date, student_id,
           last(status ORDER BY changed_at, change_id) AS status
    FROM (SELECT DISTINCT offering_id, changed_at::DATE AS change_date FROM change)
    JOIN change USING (offering_id)
    WHERE changed_at::DATE <= change_date GROUP BY ALL
), curve AS (
    SELECT offering_id, change_date, count(*) FILTER (status = 'enrolled') AS seats_held
    FROM seat GROUP BY ALL
)
SELECT curve.*,
       seats_held - lag(seats_held, 1, 0) OVER (PARTITION BY offering_id ORDER BY change_date)
           AS net_change,
       seats_held >= capacity AS is_full
FROM curve JOIN course_offerings USING (offering_id)
