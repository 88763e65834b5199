-- The columns of the stored tables, in order.
SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS position
FROM (VALUES
    ('students', ['student_id', 'first_name', 'last_name', 'email', 'created_at']),
    ('instructors', ['instructor_id', 'full_name', 'email']),
    ('courses', ['course_id', 'course_code', 'title', 'credits']),
    ('terms', ['term_id', 'name', 'start_date', 'end_date']),
    ('course_offerings', ['offering_id', 'course_id', 'term_id', 'instructor_id', 'capacity']),
    ('schedule_sessions', ['session_id', 'offering_id', 'day_of_week', 'start_time', 'end_time']),
    ('enrollments', ['enrollment_id', 'offering_id', 'student_id', 'status', 'final_grade']),
    ('course_prerequisites', ['course_id', 'prereq_course_id'])
) declared(table_name, names)
