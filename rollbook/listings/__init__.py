"""Operational listings for the registry office: short, single-purpose queries."""

from rollbook.listings.inputs import (
    cohort_sizes,
    delete_backlog,
    delete_impact,
    dumped_creation_times,
    dumped_table,
    late_registrations,
    planned_capacities,
    stored_table,
)
from rollbook.listings.people import (
    contact_list,
    credit_loads,
    current_students,
    instructor_reach,
    last_active_terms,
    mail_addressees,
    student_check_digits,
    student_directory,
    student_status_counts,
    top_credit_earners,
)
from rollbook.listings.results import (
    active_enrollments,
    borderline_grades,
    courses_passed,
    drop_rates,
    ended_without_credit,
    enrollment_details,
    enrollment_outcomes,
    failing_grades,
    grade_point_averages,
    grade_sheets,
    offering_averages,
    outstanding_failures,
    probation_list,
    rescaled_grades,
    status_spellings,
    whole_marks,
)
from rollbook.listings.teaching import (
    class_dates,
    class_size_bands,
    contact_hours,
    current_sessions,
    doubled_sessions,
    offering_shares,
    prerequisite_handbook,
    printed_timetable,
    section_codes,
    sections_per_course,
    teaching_assignments,
    unstaffed_offerings,
    unused_credit_seats,
)

__all__ = [
    "active_enrollments",
    "borderline_grades",
    "class_dates",
    "class_size_bands",
    "cohort_sizes",
    "contact_hours",
    "contact_list",
    "courses_passed",
    "credit_loads",
    "current_sessions",
    "current_students",
    "delete_backlog",
    "delete_impact",
    "doubled_sessions",
    "drop_rates",
    "dumped_creation_times",
    "dumped_table",
    "ended_without_credit",
    "enrollment_details",
    "enrollment_outcomes",
    "failing_grades",
    "grade_point_averages",
    "grade_sheets",
    "instructor_reach",
    "last_active_terms",
    "late_registrations",
    "mail_addressees",
    "offering_averages",
    "offering_shares",
    "outstanding_failures",
    "planned_capacities",
    "prerequisite_handbook",
    "printed_timetable",
    "probation_list",
    "rescaled_grades",
    "section_codes",
    "sections_per_course",
    "status_spellings",
    "stored_table",
    "student_check_digits",
    "student_directory",
    "student_status_counts",
    "teaching_assignments",
    "top_credit_earners",
    "unstaffed_offerings",
    "unused_credit_seats",
    "whole_marks",
]
