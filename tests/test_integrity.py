"""Tests for the state of tables after deletes and merges."""

from rollbook import integrity, open_registry
from tests.support import assert_same_rows, courses, collect_sorted_rows

NOW = "2025-06-01"


def test_merge_duplicate_students_is_idempotent(spark, awkward, output):
    removed_df = integrity.merge_duplicate_students(spark, awkward, output).filter(
        "action = 'removed'"
    )
    source_db = open_registry(spark, awkward)
    first_run_db = open_registry(spark, output)
    assert (
        first_run_db.enrollments.count()
        == source_db.enrollments.count() - removed_df.count()
    )
    merged_df = first_run_db.release["merged_students"]
    assert (
        first_run_db.students.count() == source_db.students.count() - merged_df.count()
    )

    assert integrity.merge_duplicate_students(spark, output, output).isEmpty()
    second_run_db = open_registry(spark, output)
    assert_same_rows(second_run_db.students, first_run_db.students)
    assert_same_rows(second_run_db.enrollments, first_run_db.enrollments)
