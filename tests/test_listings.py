"""Tests for the sort order and options of listing jobs."""

import pytest

from rollbook import listings, open_registry, provisioning
from rollbook.operators.constraints import IntegrityError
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


def test_grade_sheets_sort_grades_descending_with_nulls_first(spark, awkward):
    rows = listings.grade_sheets(spark, awkward).collect()
    sort_keys = [
        (r.course_code, r.final_grade is not None, -(r.final_grade or 0)) for r in rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_top_credit_earners_returns_first_n_of_ranking(spark, small):
    default_rows = collect_rows(listings.top_credit_earners(spark, small))
    assert default_rows == sorted(default_rows, key=lambda row: (-row[1], row[0]))
    assert (
        collect_rows(listings.top_credit_earners(spark, small, top=3))
        == default_rows[:3]
    )


def test_check_digits_validate_under_mod_97(spark, awkward):
    for student_id, check_digits in collect_rows(
        listings.student_check_digits(spark, awkward)
    ):
        assert (abs(student_id) * 100 + check_digits) % 97 == 1


def test_delete_backlog_uses_same_current_timestamp_for_all_rows(spark, small):
    assert (
        listings.delete_backlog(spark, small, as_of=None)
        .select("as_of")
        .distinct()
        .count()
        == 1
    )


def test_class_size_bands_use_custom_bin_edges(spark, registry):
    input_dir = registry(
        terms=TERMS,
        course_offerings=add_row_ids(*[(1, 2, None, 5)] * 3),
        enrollments=add_row_ids((2, 1), (3, 1), (3, 2)),
    )
    bands_df = listings.class_size_bands(spark, input_dir, edges=[2])
    assert bands_df.first().asDict() == {"term": "Spring", "under_2": 2, "from_2": 1}


def test_repeat_offerings_copies_into_target_term(spark, registry, output):
    input_dir = registry(
        terms=TERMS, course_offerings=[(4, 7, 1, 8, 30), (6, 9, 2, None, 5)]
    )
    copies_df = provisioning.repeat_offerings(
        spark, input_dir, output, term_id=1, into_term_id=2
    )
    assert collect_rows(copies_df) == [(7, 7, 2, 8, 30, 4)]
    expected_df = open_registry(spark, input_dir).offerings.union(
        copies_df.drop("copied_from")
    )
    assert_same_rows(open_registry(spark, output).offerings, expected_df)
    with pytest.raises(IntegrityError, match="no term 3"):
        provisioning.repeat_offerings(spark, input_dir, output, into_term_id=3)


def test_totals_deduplicate_active_enrollments_and_sessions(spark, registry):
    session_row = (1, 1, hours_to_seconds(9), hours_to_seconds(10.5))
    input_dir = registry(
        terms=TERMS,
        courses=courses(1, credits=4),
        students=students(1, 2, 3),
        course_offerings=[(1, 1, 2, None, 5)],
        schedule_sessions=add_row_ids(
            session_row, session_row, (1, 2, hours_to_seconds(9), hours_to_seconds(10))
        ),
        enrollments=add_row_ids(
            *[(1, 1, "enrolled")] * 3, (1, 2, "completed"), (1, 3, "dropped")
        ),
    )
    assert collect_rows(listings.unused_credit_seats(spark, input_dir)) == [(1, 3, 12)]
    assert collect_sorted_rows(listings.credit_loads(spark, input_dir)) == [
        (1, 4),
        (2, 4),
        (3, 0),
    ]
    assert collect_rows(listings.contact_hours(spark, input_dir)) == [(1, 4, 2.5)]
