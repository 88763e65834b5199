SELECT report, (SELECT name FROM ${latest_term}) AS term, row_count
FROM (
    SELECT 'enrollment_ranking', count(*) FROM ${enrollment_ranking}
    UNION ALL SELECT 'instructor_workload', count(*) FROM ${instructor_workload}
    UNION ALL SELECT 'grade_distribution', count(*) FROM ${grade_distribution}
    UNION ALL SELECT 'prerequisite_violations', count(*) FROM ${prerequisite_violations}
    UNION ALL SELECT 'schedule_conflicts', count(*) FROM ${schedule_conflicts}
    UNION ALL SELECT 'capacity_status', count(*) FROM ${capacity_status}
) counted(report, row_count)
