SELECT course_id, count(*) AS graded, quantile_cont(final_grade::DOUBLE, 0.25) AS p25,
       quantile_cont(final_grade::DOUBLE, 0.5) AS p50,
       quantile_cont(final_grade::DOUBLE, 0.75) AS p75, stddev_samp(final_grade) AS grade_stddev
FROM ${graded_work} JOIN courses USING (course_id) GROUP BY course_id
