WITH meeting AS (
    SELECT * FROM ${held_seats} JOIN schedule_sessions USING (offering_id)
    WHERE day_of_week BETWEEN 1 AND 7 AND start_time < end_time
), moment AS (
    SELECT student_id, day_of_week, tick, count(*) FILTER (step = 1) AS starting,
           sum(sum(step)) OVER today AS running, lead(tick) OVER today - tick AS span
    FROM (SELECT *, unnest([start_time, end_time]) AS tick, unnest([1, -1]) AS step FROM meeting)
    GROUP BY student_id, day_of_week, tick
    WINDOW today AS (PARTITION BY student_id, day_of_week ORDER BY tick)
)
SELECT student_id, day_of_week, sum(starting)::BIGINT AS meetings,
       count(*) FILTER (running = 0) AS blocks,
       (sum(span) FILTER (running > 0))::BIGINT AS busy_seconds,
       coalesce(sum(span) FILTER (running = 0), 0)::BIGINT AS idle_seconds
FROM moment GROUP BY ALL
