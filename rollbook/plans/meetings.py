"""Queries for students' weekly meetings and schedule conflicts.

Duplicate enrollments and sessions are aggregated into counts before meetings are paired, so
duplicates never cause join fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull

from rollbook.functions.statuses import is_enrolled
from rollbook.model.tables import ENROLLMENT_KEY
from rollbook.operators.intervals import overlap_join
from rollbook.operators.skew import join_aggregates, repartition_by_row_count
from rollbook.sources.registry import Registry
from rollbook.sources.scratch import materialize


def get_held_seats(db: Registry, offerings: DataFrame, *columns: str) -> DataFrame:
    """Return each seat in `offerings` held by an existing student, with the offering's `columns`.

    ``seat_rows`` counts the seat's enrollment rows, and ``first_enrollment_id`` is their lowest id.
    """
    join_keys = db.key("offering_id")
    enrolled_df = db.enrollments.filter(is_enrolled()).join(
        offerings.select(*join_keys, *columns), join_keys
    )
    seats = (
        repartition_by_row_count(
            enrolled_df, db.key(*ENROLLMENT_KEY), db.enrollments.count()
        )
        .groupBy(db.key(*ENROLLMENT_KEY, *columns))
        .agg(
            count("*").alias("seat_rows"),
            F.min("enrollment_id").alias("first_enrollment_id"),
        )
    )
    return db.existing(seats, "students")


def with_meetings(
    db: Registry, df: DataFrame, offering_col: str = "offering_id"
) -> DataFrame:
    """Join each row to the distinct meeting days and times of the offering in `offering_col`.

    ``session_rows`` is the number of session rows for each meeting.
    """
    meetings = (
        db.sessions.filter(isnotnull("day_of_week"))
        .withColumnRenamed("offering_id", offering_col)
        .groupBy(db.key(offering_col, "day_of_week", "start_time", "end_time"))
        .agg(count("*").alias("session_rows"))
    )
    return join_aggregates(df, meetings, db.key(offering_col))


def find_meeting_conflicts(db: Registry, seats: DataFrame) -> DataFrame:
    """Return each student's overlapping meeting pairs. Side ``_1`` has the lower offering id."""
    meetings = materialize(with_meetings(db, seats))
    pairs = overlap_join(meetings, meetings, db.key("student_id", "day_of_week"))
    return pairs.filter("offering_id_1 < offering_id_2")


def find_seat_conflicts(db: Registry, seats: DataFrame) -> DataFrame:
    """Return seats that conflict with the student's other seats, with the count as ``clashes``."""
    return (
        find_meeting_conflicts(db, seats)
        .select("student_id", "offering_id_1", "offering_id_2")
        .distinct()
        .selectExpr(
            "student_id", "explode(array(offering_id_1, offering_id_2)) AS offering_id"
        )
        .groupBy(ENROLLMENT_KEY)
        .agg(count("*").alias("clashes"))
    )


def get_open_sections(sections: DataFrame, *columns: str) -> DataFrame:
    """Return course sections with ``seats_left``, aliasing the offering id as ``alternative_id``."""
    return sections.filter("seats_left > 0 AND course_id IS NOT NULL").selectExpr(
        "course_id", "offering_id AS alternative_id", "seats_left", *columns
    )


def filter_feasible_alternatives(
    db: Registry, candidates: DataFrame, seats: DataFrame
) -> DataFrame:
    """Keep the `candidates` (seat and ``alternative_id`` pairs) that the student could switch to.

    The alternative must not be among the student's `seats`, and must not conflict with any of them
    except the one being replaced.
    """
    held_seats = seats.select(ENROLLMENT_KEY)
    held_alternatives = held_seats.withColumnRenamed("offering_id", "alternative_id")
    candidates = materialize(
        candidates.join(held_alternatives, held_alternatives.columns, "left_anti")
    )
    candidate_meetings = with_meetings(
        db, candidates.select(*ENROLLMENT_KEY, "alternative_id"), "alternative_id"
    )
    conflicts = (
        overlap_join(
            candidate_meetings,
            with_meetings(db, held_seats),
            ["student_id", "day_of_week"],
        )
        .filter("offering_id_1 <> offering_id_2")
        .selectExpr(
            "student_id",
            "offering_id_1 AS offering_id",
            "alternative_id_1 AS alternative_id",
        )
    )
    return candidates.join(conflicts, conflicts.columns, "left_anti")
