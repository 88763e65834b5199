"""Incremental, replayed and resumed runs of the change feed must match a single full run."""

import pytest

from rollbook import changes, open_registry
from rollbook.catalog import expected_sql
from tests.support import (
    assert_same_rows,
    add_row_ids,
    run_sql,
    collect_sorted_rows,
    stop,
    students,
)


def test_grade_summary_handles_out_of_order_and_replayed_changes(
    spark, awkward, output
):
    db = open_registry(spark, awkward)
    for batch_filter in ("change_id % 2 = 0", "change_id % 2 <> 0", "true"):
        batch_db = db.with_tables(enrollment_changes=db.changes.filter(batch_filter))
        summary_df = changes.refresh_grade_summary(spark, batch_db, output)
    assert_same_rows(
        summary_df, run_sql(awkward, expected_sql(changes.refresh_grade_summary))
    )


def make_two_student_registry(registry, *events):
    """Create a two-student registry where student 1 has a grade of 50 in the only offering.

    Each of `events` is a (student_id, status, grade) change record.
    """
    return registry(
        students=students(1, 2),
        course_offerings=[(1, None, None, None, 5)],
        enrollments=[(1, 1, 1, "completed", "50")],
        enrollment_changes=add_row_ids(
            *((1, *event, "2025-01-01", "2025-01-01") for event in events)
        ),
    )
