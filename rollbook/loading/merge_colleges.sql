WITH record AS (
    FROM ${typed_records} WHERE load_id NOT IN (SELECT load_id FROM ${load_faults})
), stored(table_name, id, known_as) AS (
    SELECT 'students', student_id, email FROM students
    UNION ALL SELECT 'instructors', instructor_id, email FROM instructors
    UNION ALL SELECT 'courses', course_id, course_code FROM courses
    UNION ALL SELECT 'terms', term_id, name FROM terms
    UNION ALL SELECT 'course_offerings', offering_id, NULL FROM course_offerings
    UNION ALL SELECT 'schedule_sessions', session_id, NULL FROM schedule_sessions
    UNION ALL SELECT 'enrollments', enrollment_id, NULL FROM enrollments
), entity AS (
    SELECT row_id, load_id, table_name, column_name, fields[column_name] AS local_id,
           coalesce(fields['email'], fields['course_code'], fields['name']) AS known_as
    FROM record JOIN ${declared_columns} USING (table_name)
    WHERE position = 1 AND table_name <> 'course_prerequisites'
), contest AS (
    SELECT entity.*, id AS stored_id,
           if(known_as IS NULL, row_id, min(row_id) OVER (PARTITION BY table_name, known_as)) AS winner
    FROM entity LEFT JOIN stored USING (table_name, known_as)
), merged AS (
    SELECT row_id, load_id, column_name, local_id, stored_id IS NULL AND winner = row_id AS is_new,
           coalesce(
               stored_id,
               (SELECT coalesce(max(id), 0) FROM stored WHERE stored.table_name = contest.table_name)
                   + dense_rank() OVER (PARTITION BY table_name, stored_id ORDER BY winner)
           ) AS id
    FROM contest
), rewritten AS (
    SELECT field.row_id, field.load_id, field.table_name AS target_table,
           map_from_entries(list((field.column_name, id))) AS ids
    FROM (SELECT *, unnest(map_keys(fields)) AS column_name FROM record) field
    LEFT JOIN merged ON merged.load_id = field.load_id AND local_id = fields[field.column_name]
        AND merged.column_name = replace(field.column_name, 'prereq_', '')
    GROUP BY ALL
), new_edge AS (
    SELECT min(row_id) AS row_id
    FROM rewritten ANTI JOIN course_prerequisites
        ON course_id = ids['course_id'] AND prereq_course_id = ids['prereq_course_id']
    WHERE target_table = 'course_prerequisites'
    GROUP BY ids['course_id'], ids['prereq_course_id']
)
SELECT row_id, load_id, target_table,
       if(row_id IN (FROM new_edge UNION SELECT row_id FROM merged WHERE is_new),
          'inserted', 'matched') AS outcome,
       ids['student_id'] AS student_id, ids['instructor_id'] AS instructor_id,
       ids['course_id'] AS course_id, ids['term_id'] AS term_id, ids['offering_id'] AS offering_id,
       ids['session_id'] AS session_id, ids['enrollment_id'] AS enrollment_id,
       ids['prereq_course_id'] AS prereq_course_id
FROM rewritten
