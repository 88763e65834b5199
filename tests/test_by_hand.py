"""Check jobs against manually calculated results on a synthetic four-student registry."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal

import pytest

from rollbook.catalog import JOBS
from tests.support import (
    TERMS,
    hours_to_seconds,
    add_row_ids,
    collect_sorted_rows,
    students,
    write_registry,
)

# Spring starts on 27 January, so its census is at 00:00 on 10 February.
JAN_27, FEB_1, FEB_9, FEB_10 = (
    datetime(2025, *day) for day in [(1, 27), (2, 1), (2, 9), (2, 10)]
)

TABLES = {
    "terms": TERMS,
    "students": students(1, 2, 3, 4),
    "instructors": [(1, "Kim", "kim@example.org")],
    "courses": [
        (1, "A", "Algebra", 2),
        (2, "B", "Biology", 4),
        (3, "C", "Chemistry", 1),
    ],
    "course_prerequisites": [(2, 1), (3, 99)],
    "course_offerings": add_row_ids((1, 1, 1, 9), (2, 1, None, 9), (1, 2, 1, 1)),
    "schedule_sessions": add_row_ids(
        (3, 1, hours_to_seconds(9), hours_to_seconds(11)),
        (3, 1, hours_to_seconds(10), hours_to_seconds(12)),
        (3, 1, hours_to_seconds(12), hours_to_seconds(13)),
    ),
    "enrollments": add_row_ids(
        (1, 1, "completed", "59.50"),
        (2, 1, "completed", "40"),
        (1, 2, "completed", "30"),
        (3, 2, "completed", "90"),
        (2, 3, "completed", "60"),
        (3, 3, "enrolled"),
        (3, 1, "enrolled"),
        (3, 3, "enrolled"),
        (1, 4, "dropped"),
        (2, 4, "completed"),
        (3, 99, "Enrolled"),
    ),
    "enrollment_changes": add_row_ids(
        (3, 4, "enrolled", None, JAN_27, JAN_27),
        (3, 4, "dropped", None, FEB_9, FEB_10),
        (3, 4, "enrolled", None, FEB_1, FEB_1),
    ),
    "term_plans": [(1, None, None, None, None, 2, 50), (2, None, None, 7, None, 3, 2)],
    "delete_requests": [(1, 1, 3, None, None, None, "2025-06-29")],
}

# Job name -> (columns to select, expected rows).
EXPECTED_RESULTS = {
    "class_rank": (
        "student_id avg_grade class_rank",
        [(1, 46.5, 3), (2, 60, 1), (3, 60, 1)],
    ),
    "census_snapshot": ("*", [(3, FEB_10, 1, 0)]),
    "enrollment_history": (
        "version status valid_from valid_to changes",
        [(1, "enrolled", JAN_27, FEB_9, 2), (2, "dropped", FEB_9, None, 1)],
    ),
    "waitlist_positions": ("*", [(3, 1, 1, 1)]),
    "late_registrations": ("change_id days_late", [(3, 5)]),
    "planned_capacities": ("plan_id capacity", [(1, 25), (2, 7)]),
    "cohort_sizes": ("*", [(1, 3), (2, 0)]),
    "delete_backlog": ("days_waiting", [2]),
    "delete_impact": ("*", [(1, 7)]),
    "current_students": ("student_id", [1, 3]),
    "last_active_terms": ("student_id term_id", [(1, 2), (2, 2), (3, 2), (4, 1)]),
    "student_status_counts": (
        "*",
        [(1, 1, 2, 0), (2, 0, 2, 0), (3, 2, 1, 0), (4, 0, 1, 1)],
    ),
    "top_credit_earners": ("*", [(2, 2), (3, 4)]),
    "instructor_reach": ("*", [(1, 3)]),
    "enrollment_details": ("enrollment_id", range(1, 11)),
    "active_enrollments": ("enrollment_id", [*range(1, 9), 10]),
    "failing_grades": ("enrollment_id", [1, 2, 3]),
    "borderline_grades": ("enrollment_id", [1, 5]),
    "ended_without_credit": ("enrollment_id", [1, 2, 3, 9, 10]),
    "whole_marks": ("mark misleading", [(30, 0), (40, 0), (60, 0), (60, 1), (90, 0)]),
    "rescaled_grades": ("rescaled_grade", [6, 8, Decimal("11.90"), 12, 18]),
    "grade_point_averages": ("*", [(1, 0), (2, 2), (3, 1)]),
    "courses_passed": ("student_id course_id", [(2, 1), (3, 2)]),
    "outstanding_failures": ("*", [(1, 1), (1, 2)]),
    "probation_list": ("*", [(1, 2, 6)]),
    "offering_averages": ("*", [(1, 44.75), (2, 50), (3, 90)]),
    "drop_rates": ("*", [(1, Decimal("14.29")), (2, 0)]),
    "status_spellings": (
        "*",
        [("Enrolled", 1), ("completed", 6), ("dropped", 1), ("enrolled", 3)],
    ),
    "prerequisite_handbook": ("*", [("B", "Biology", "A", "Algebra")]),
    "sections_per_course": ("*", [(1, "A", 2, 2), (2, "B", 1, 0), (3, "C", 0, 0)]),
    "section_codes": ("section", ["A-1", "A-3", "B-2"]),
    "teaching_assignments": ("*", [(3, 1, "Kim")]),
    "unstaffed_offerings": ("offering_id", [2]),
    "offering_shares": ("offering_id share", [(1, 3 / 11), (2, 3 / 11), (3, 5 / 11)]),
    "doubled_sessions": (
        "start_time other_sessions",
        [(hours_to_seconds(9), 1), (hours_to_seconds(10), 1)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dir = write_registry(tmp_path_factory.mktemp("by-hand"), **TABLES)

    def run_job(name):
        return collect_sorted_rows(
            JOBS[name](spark, input_dir).select(EXPECTED_RESULTS[name][0].split())
        )

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in EXPECTED_RESULTS}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_matches_manually_calculated_result(results, name):
    expected = [
        row if isinstance(row, tuple) else (row,) for row in EXPECTED_RESULTS[name][1]
    ]
    assert results[name].result() == expected
