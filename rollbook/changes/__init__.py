"""Batch jobs that validate, apply and replay the change feed."""

from rollbook.changes.grade_summary import refresh_grade_summary
from rollbook.changes.replaying import (
    census_snapshot,
    daily_seat_curve,
    enrollment_history,
)
from rollbook.changes.vetting import check_grade_batches, quarantine_changes

__all__ = [
    "census_snapshot",
    "check_grade_batches",
    "daily_seat_curve",
    "enrollment_history",
    "quarantine_changes",
    "refresh_grade_summary",
]
