"""Tests for the six term reports using handwritten edge cases."""

from decimal import Decimal

import pytest

from rollbook import Registry, latest_release, open_registry, reports
from rollbook.model.tables import STORED_TABLES
from rollbook.reports.term_reports import TERM_REPORTS
from tests.support import (
    TERMS,
    assert_same_rows,
    courses,
    hours_to_seconds,
    add_row_ids,
    collect_rows,
    collect_sorted_rows,
    students,
)

SORT_KEYS = {
    "enrollment_ranking": lambda r: (-r.total_enrollments, r.course_code),
    "instructor_workload": lambda r: (
        -r.total_credit_hours,
        -r.total_sessions,
        r.instructor,
    ),
    "grade_distribution": lambda r: (-r.completed_count, r.course_code),
    "prerequisite_violations": lambda r: (
        r.enrolled_course,
        r.student_id,
        r.missing_prereq,
    ),
    "schedule_conflicts": lambda r: (r.student_id, r.day_of_week, r.start_1),
    "capacity_status": lambda r: (r.seats_left, r.course_code),
}


@pytest.mark.parametrize("report", TERM_REPORTS)
def test_report_has_expected_sort_order(spark, awkward, report):
    keys = [SORT_KEYS[report.__name__](row) for row in report(spark, awkward).collect()]
    assert len(keys) > 1
    assert keys == sorted(keys)


def test_term_defaults_to_latest_by_start_date_then_id_unless_specified(
    spark, registry
):
    tables = registry(
        terms=[
            *TERMS,
            (3, "Tied", *TERMS[1][2:]),
            (9, "Old", "2020-01-01", "2020-02-01"),
        ],
        courses=courses(1),
        course_offerings=add_row_ids(*((1, term, None, 5) for term in (1, 2, 3, 9))),
    )
    assert reports.enrollment_ranking(spark, tables).first().term == "Tied"
    assert reports.enrollment_ranking(spark, tables, term_id=9).first().term == "Old"
    assert reports.enrollment_ranking(spark, tables, term_id=4).isEmpty()


def test_ranking_counts_all_enrollments_and_includes_zero_counts(spark, registry):
    tables = registry(
        terms=TERMS,
        courses=courses(1, 2, 3),
        course_offerings=add_row_ids(
            *[(1, 2, None, 5)] * 2, (2, 2, None, 5), (3, 1, None, 5)
        ),
        enrollments=add_row_ids((1, 1, "dropped"), (2, None, None), (2, 1, "Enrolled")),
    )
    assert collect_rows(
        reports.enrollment_ranking(spark, tables).drop("term", "title")
    ) == [
        ("C1", 3, 0, 0, 1),
        ("C2", 0, 0, 0, 0),
    ]


def test_workload_groups_by_instructor_name_and_counts_credits_once_per_offering(
    spark, registry
):
    tables = registry(
        terms=TERMS,
        courses=courses(1),
        instructors=add_row_ids(
            ("Kim", "a"), ("Kim", "b"), ("kim", "c"), ("Idle", "d")
        ),
        course_offerings=add_row_ids(
            (1, 2, 1, 5), (1, 2, 2, 5), (1, 2, 3, 5), (None, 2, 4, 5)
        ),
        schedule_sessions=add_row_ids(*[(1, 1, 0, 60)] * 3),
    )
    assert collect_rows(reports.instructor_workload(spark, tables).drop("term")) == [
        ("Kim", 2, 6, 3),
        ("kim", 1, 3, 0),
    ]


def test_grade_distribution_uses_open_ended_buckets_and_rounds_once(spark, registry):
    grades = {
        1: ["-5", "59.99", "60", "70", "89.99", "90", "105"],
        2: ["60"] * 23 + ["0"] * 137,
        3: ["0.01"] * 10_000 + ["0"] * 10_001,
        4: ["-0.01", "0"],
    }
    tables = registry(
        terms=TERMS,
        courses=courses(*grades),
        course_offerings=add_row_ids(*((course, 2, None, 5) for course in grades)),
        enrollments=add_row_ids(
            *((n, 1, "completed", g) for n in grades for g in grades[n])
        ),
    )
    assert collect_sorted_rows(
        reports.grade_distribution(spark, tables).drop("title")
    ) == [
        ("C1", 7, Decimal("71.43"), 2, 1, 1, 1, 2, Decimal("67.14")),
        ("C2", 160, Decimal("14.38"), 0, 0, 0, 23, 137, Decimal("8.63")),
        ("C3", 20_001, Decimal("0.00"), 0, 0, 0, 0, 20_001, Decimal("0.00")),
        ("C4", 2, Decimal("0.00"), 0, 0, 0, 0, 2, Decimal("-0.01")),
    ]


def test_violations_check_only_direct_prerequisites_and_accept_any_passing_attempt(
    spark, registry
):
    tables = registry(
        terms=TERMS,
        students=students(1, 2),
        courses=courses(1, 2, 3),
        course_prerequisites=[(1, 2), (2, 3)],
        course_offerings=add_row_ids((1, 2, None, 5), (1, 2, None, 5), (2, 1, None, 5)),
        enrollments=add_row_ids(
            (3, 1, "completed", 10),
            (3, 1, "completed", 60),
            (1, 1, "enrolled"),
            (1, 2, "enrolled"),
            (2, 2, "completed"),
        ),
    )

    def collect_violations(**options):
        report = reports.prerequisite_violations(spark, tables, **options)
        return collect_rows(report.select("student_id", "missing_prereq"))

    assert collect_violations() == [(2, "C2"), (2, "C2")]
    assert collect_violations(pass_mark=61) == [(1, "C2"), (2, "C2"), (2, "C2")]


def test_conflicts_require_strict_overlap_between_different_offerings(spark, registry):
    tables = registry(
        terms=TERMS,
        students=students(1),
        courses=courses(1),
        course_offerings=add_row_ids((1, 2, None, 5), (1, 2, None, 5)),
        enrollments=add_row_ids(
            (1, 1, "enrolled"), (2, 1, "enrolled"), (2, 1, "enrolled")
        ),
        schedule_sessions=add_row_ids(
            *(
                (1, 1, hours_to_seconds(9), hours_to_seconds(10)),
                (2, 1, hours_to_seconds(10), hours_to_seconds(11)),
            ),
            *(
                (1, 2, hours_to_seconds(10), hours_to_seconds(10.5)),
                (2, 2, hours_to_seconds(9), hours_to_seconds(24)),
            ),
            *(
                (1, 3, hours_to_seconds(9), hours_to_seconds(11)),
                (1, 3, hours_to_seconds(10), hours_to_seconds(12)),
            ),
            *(
                (1, None, hours_to_seconds(9), hours_to_seconds(11)),
                (2, None, hours_to_seconds(9), hours_to_seconds(11)),
            ),
        ),
    )
    report = reports.schedule_conflicts(spark, tables)
    conflict = (2, "10:00:00", "10:30:00", "09:00:00", "24:00:00")
    assert collect_rows(report.select("day_of_week", *report.columns[-4:])) == [
        conflict,
        conflict,
    ]


def test_capacity_status_assigns_labels_and_excludes_offerings_without_instructor(
    spark, registry
):
    enrollment_counts = {1: 7, 2: 8, 3: 9, 4: 10, 5: 11, 6: 12}
    tables = registry(
        terms=TERMS,
        courses=courses(1),
        instructors=[(1, "Kim", "a")],
        course_offerings=add_row_ids(*[(1, 2, 1, 10)] * 5, (1, 2, None, 10)),
        enrollments=add_row_ids(
            *(
                (n, None, "enrolled")
                for n in enrollment_counts
                for _ in range(enrollment_counts[n])
            )
        ),
    )
    report = reports.capacity_status(spark, tables)
    assert collect_rows(report.select("seats_left", "capacity_status")) == [
        (-1, "AT/OVER CAPACITY"),
        (0, "AT/OVER CAPACITY"),
        (1, "NEAR CAPACITY"),
        (2, "NEAR CAPACITY"),
        (3, "OK"),
    ]


@pytest.mark.parametrize("report", TERM_REPORTS)
def test_scopes_are_reported_independently(spark, awkward, small, report):
    campuses = {"north": awkward, "south": small, "twin": awkward}

    def union_campuses(read_fn):
        north_df, south_df, twin_df = (
            read_fn(input_dir).selectExpr(f"'{name}' AS campus", "*")
            for name, input_dir in campuses.items()
        )
        return north_df.union(south_df).union(twin_df)

    tables = {
        name: union_campuses(lambda path, n=name: open_registry(spark, path)[n])
        for name in STORED_TABLES
    }
    scoped_report = report(spark, Registry(tables, scope=["campus"]))
    assert_same_rows(
        scoped_report, union_campuses(lambda input_dir: report(spark, input_dir))
    )


def test_rerun_replaces_published_reports(spark, awkward, empty, output):
    reports.publish_reports(spark, awkward, output)
    first = latest_release(spark, output)
    reports.publish_reports(spark, empty, output)
    second = latest_release(spark, output)
    for name, sort_key in SORT_KEYS.items():
        files = sorted(first[name].inputFiles())
        keys = [
            sort_key(row)
            for file in files
            for row in spark.read.parquet(file).collect()
        ]
        assert keys and keys == sorted(keys)
        assert second[name].isEmpty()
        assert second[name].dtypes == first[name].dtypes
