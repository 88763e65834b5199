"""Cross-term analytics: student progress, grading, demand and course affinity."""

from rollbook.analytics.affinity import (
    course_flows,
    frequent_course_sets,
    similar_courses,
)
from rollbook.analytics.demand import (
    approx_distinct_students,
    enrollment_trend,
    seat_utilization_rollup,
    top_courses_per_term,
)
from rollbook.analytics.grading import (
    approx_grade_quantiles,
    grade_audit_sample,
    grade_percentiles,
    instructor_grading_gap,
    retake_outcomes,
)
from rollbook.analytics.progress import (
    class_rank,
    cohort_retention,
    student_term_standing,
    student_transcripts,
)

__all__ = [
    "approx_distinct_students",
    "approx_grade_quantiles",
    "class_rank",
    "cohort_retention",
    "course_flows",
    "enrollment_trend",
    "frequent_course_sets",
    "grade_audit_sample",
    "grade_percentiles",
    "instructor_grading_gap",
    "retake_outcomes",
    "seat_utilization_rollup",
    "similar_courses",
    "student_term_standing",
    "student_transcripts",
    "top_courses_per_term",
]
