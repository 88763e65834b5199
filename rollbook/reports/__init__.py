"""The six term reports, and jobs that publish reports and rosters as files."""

from rollbook.reports.publishing import export_rosters, publish_reports
from rollbook.reports.term_reports import (
    capacity_status,
    enrollment_ranking,
    grade_distribution,
    instructor_workload,
    prerequisite_violations,
    schedule_conflicts,
)

__all__ = [
    "capacity_status",
    "enrollment_ranking",
    "export_rosters",
    "grade_distribution",
    "instructor_workload",
    "prerequisite_violations",
    "publish_reports",
    "schedule_conflicts",
]
