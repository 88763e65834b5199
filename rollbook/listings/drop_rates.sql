SELECT course_id,
       ((20000 * count(*) FILTER (status = 'dropped') + count(*)) // (2 * count(*)) * 0.01)
           ::DECIMAL(5, 2) AS drop_rate_pct
FROM enrollments JOIN course_offerings USING (offering_id) JOIN courses USING (course_id)
WHERE status IN ('enrolled', 'completed', 'dropped') GROUP BY course_id
