WITH offer AS (
    SELECT plan_id, plan_id > min(plan_id) OVER (PARTITION BY offering_id, student_id) OR EXISTS (
        SELECT 1 FROM enrollments e
        WHERE e.offering_id = cohort.offering_id AND e.student_id = cohort.student_id) AS collides
    FROM ${cohort_rows} cohort WHERE status = 'completed'
)
SELECT plan_id, count(collides) AS rows_offered, count(*) FILTER (collides) AS conflicts,
       if(conflicts = 0, rows_offered, 0) AS rows_appended
FROM (SELECT DISTINCT plan_id FROM term_plans WHERE status = 'completed')
LEFT JOIN offer USING (plan_id)
GROUP BY plan_id
