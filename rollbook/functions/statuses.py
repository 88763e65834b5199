"""Predicates on ``status`` and ``final_grade``. Statuses are case- and whitespace-sensitive."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from rollbook.model.policy import COMPLETED, DROPPED, ENROLLED, PASS_MARK, STATUSES


def is_enrolled() -> Column:
    """Match enrollments that are in progress."""
    return col("status") == ENROLLED


def is_completed() -> Column:
    """Match completed enrollments, with or without a grade."""
    return col("status") == COMPLETED


def is_dropped() -> Column:
    """Match dropped enrollments."""
    return col("status") == DROPPED


def is_active() -> Column:
    """Match enrollments that are in progress or completed."""
    return col("status").isin(ENROLLED, COMPLETED)


def has_valid_status() -> Column:
    """Match enrollments with one of the three allowed statuses."""
    return col("status").isin(*STATUSES)


def is_graded() -> Column:
    """Match completed enrollments with a non-null grade."""
    return is_completed() & col("final_grade").isNotNull()


def is_pass(pass_mark: float = PASS_MARK) -> Column:
    """Match completed enrollments graded at or above the pass mark."""
    return is_completed() & (col("final_grade") >= pass_mark)
