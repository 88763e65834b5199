-- The 42 integrity rules.
SELECT table_name, kind, unnest(string_split(rules, ' ')) AS rule_columns
FROM (VALUES
    ('students', 'not_null', 'first_name last_name email'),
    ('students', 'primary_key', 'student_id'),
    ('students', 'unique', 'email'),
    ('instructors', 'not_null', 'full_name email'),
    ('instructors', 'primary_key', 'instructor_id'),
    ('instructors', 'unique', 'email'),
    ('courses', 'not_null', 'course_code title credits'),
    ('courses', 'primary_key', 'course_id'),
    ('courses', 'unique', 'course_code'),
    ('courses', 'domain', 'credits'),
    ('terms', 'not_null', 'name start_date end_date'),
    ('terms', 'primary_key', 'term_id'),
    ('terms', 'unique', 'name'),
    ('terms', 'row', 'start_date,end_date'),
    ('course_offerings', 'not_null', 'capacity'),
    ('course_offerings', 'primary_key', 'offering_id'),
    ('course_offerings', 'domain', 'capacity'),
    ('course_offerings', 'foreign_key', 'course_id term_id instructor_id'),
    ('schedule_sessions', 'not_null', 'start_time end_time'),
    ('schedule_sessions', 'primary_key', 'session_id'),
    ('schedule_sessions', 'domain', 'day_of_week'),
    ('schedule_sessions', 'row', 'start_time,end_time'),
    ('schedule_sessions', 'foreign_key', 'offering_id'),
    ('enrollments', 'primary_key', 'enrollment_id'),
    ('enrollments', 'unique', 'offering_id,student_id'),
    ('enrollments', 'domain', 'status'),
    ('enrollments', 'foreign_key', 'offering_id student_id'),
    ('course_prerequisites', 'primary_key', 'course_id,prereq_course_id'),
    ('course_prerequisites', 'row', 'course_id,prereq_course_id'),
    ('course_prerequisites', 'foreign_key', 'course_id prereq_course_id')
) declared(table_name, kind, rules)
