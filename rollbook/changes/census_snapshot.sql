WITH dated AS (
    SELECT *, (start_date + 14)::TIMESTAMP AS census_at
    FROM ${valid_changes} JOIN course_offerings USING (offering_id) JOIN terms USING (term_id)
), seat AS (
    SELECT offering_id, student_id, census_at,
           last(status ORDER BY changed_at, change_id)
               FILTER (greatest(changed_at, received_at) < census_at) AS as_known,
           last(status ORDER BY changed_at, change_id) FILTER (changed_at < census_at) AS in_fact
    FROM dated GROUP BY ALL
)
SELECT offering_id, census_at, count(*) FILTER (as_known = 'enrolled') AS enrolled_as_known,
       count(*) FILTER (in_fact = 'enrolled') AS enrolled_final
FROM seat GROUP BY ALL
