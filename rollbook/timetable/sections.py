"""Waitlist positions and alternatives for students in over-capacity or conflicting sections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from rollbook.model.tables import ENROLLMENT_KEY
from rollbook.operators.numbering import number_within
from rollbook.operators.skew import join_aggregates, tiled_join
from rollbook.plans.coursework import with_seats_left
from rollbook.plans.meetings import (
    find_seat_conflicts,
    filter_feasible_alternatives,
    get_held_seats,
    get_open_sections,
)
from rollbook.plans.terms import get_term_offerings, get_term_timetable
from rollbook.sources.registry import Source, open_registry
from rollbook.sources.scratch import materialize


def waitlist_positions(
    spark: SparkSession, source: Source, term_id: int | None = None
) -> DataFrame:
    """Build first-come, first-served waitlists for over-capacity offerings.

    Students are ranked by their first enrollment id, and those beyond the capacity are returned.
    """
    db = open_registry(spark, source)
    offerings = get_term_offerings(db, term_id).withColumn(
        "room", greatest("capacity", lit(0))
    )
    seats = materialize(get_held_seats(db, offerings, "room"))
    over_capacity = (
        seats.groupBy("offering_id")
        .agg((count("*") - F.max("room")).alias("waitlist_length"))
        .filter(col("waitlist_length") > 0)
    )
    queues = join_aggregates(seats, over_capacity, "offering_id")
    return (
        number_within(queues, ["offering_id"], ["first_enrollment_id"], "place")
        .filter("place > room")
        .selectExpr(*ENROLLMENT_KEY, "place - room AS position", "waitlist_length")
    )


def alternative_sections(
    spark: SparkSession, source: Source, term_id: int | None = None
) -> DataFrame:
    """For students with a conflict, suggest open sections of the course that fit their schedule.

    Suggestions are independent and reserve no seats; `resection_students` builds a consistent plan.
    """
    db = get_term_timetable(open_registry(spark, source), term_id)
    seats = materialize(
        get_held_seats(db, db.offerings, "course_id").select(
            *ENROLLMENT_KEY, "course_id"
        )
    )
    conflicting_seats = materialize(
        seats.join(find_seat_conflicts(db, seats), ENROLLMENT_KEY, "left_semi")
    )
    open_sections = get_open_sections(with_seats_left(db, db.offerings))
    alternatives = filter_feasible_alternatives(
        db, tiled_join(conflicting_seats, open_sections, ["course_id"]), seats
    )
    return alternatives.select(
        "student_id", "offering_id", "alternative_id", "seats_left"
    )
