SELECT time_bucket(INTERVAL 15 MINUTES, changed_at) - to_minutes(back) AS window_start,
       count(*) AS changes, count(*) FILTER (status = 'enrolled') AS registrations,
       count(*) FILTER (status = 'completed') AS completions,
       count(*) FILTER (status = 'dropped') AS drops
FROM (SELECT DISTINCT * FROM enrollment_changes), range(0, 60, 15) quarters(back)
GROUP BY ALL
