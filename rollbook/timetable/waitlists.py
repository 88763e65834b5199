"""Replay a term's registrations with capacity enforced, without processing events sequentially.

An *interval* (a row of ``stays``) is one continuous period a student spends in an offering's queue.
Students only move forward, so an interval gets a seat if and only if, when it ends, the number of
earlier intervals still open is below the capacity. Once the initial capacity is filled, released
seats are matched in order to the remaining intervals that get a seat.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, greatest, lit

from rollbook.functions.statuses import has_valid_status, is_enrolled
from rollbook.model.tables import ENROLLMENT_KEY
from rollbook.operators.frames import union_all
from rollbook.operators.merge import last_per_key
from rollbook.operators.numbering import (
    count_earlier,
    number_rows,
    number_within,
    with_offset_row,
)
from rollbook.plans.meetings import get_held_seats
from rollbook.plans.terms import get_term_offerings
from rollbook.session import run_concurrently
from rollbook.sources.registry import Registry, Source, open_registry
from rollbook.sources.scratch import materialize, materialized

_QUEUE_KEY = ["offering_id"]


@materialized
def promote_waitlists(
    spark: SparkSession, source: Source, term_id: int | None = None
) -> DataFrame:
    """Waitlist students beyond each offering's capacity and assign released seats in FIFO order.

    Each queue starts with the stored ``enrolled`` students, ordered by first enrollment id. Changes
    are then applied in event order: a registration joins the queue, a drop or completion leaves it.
    Returns the outcome of each student's latest interval: ``seated`` immediately, ``promoted`` (with
    the timestamp), ``gave_up`` before getting a seat, or ``waiting`` (with the position), and
    whether they hold a seat after the last event.
    """
    db = open_registry(spark, source)
    offerings = get_term_offerings(db, term_id).withColumn(
        "room", greatest("capacity", lit(0))
    )
    stays = _with_ahead_count(
        number_within(
            _build_waitlist_intervals(db, offerings), _QUEUE_KEY, ["entry"], "place"
        )
    )

    seated = stays.filter("ahead < room")
    assignments, exits = run_concurrently(
        spark,
        [
            partial(number_within, seated, _QUEUE_KEY, ["place"], "turn"),
            partial(
                number_within,
                seated.dropna(subset="exit"),
                _QUEUE_KEY,
                ["exit"],
                "turn",
            ),
        ],
    )
    released_seats = exits.selectExpr(
        *_QUEUE_KEY, "turn + room AS turn", "exit AS freed"
    )
    assignments = assignments.join(released_seats, [*_QUEUE_KEY, "turn"], "left")
    all_intervals = union_all([assignments, stays.filter("ahead >= room")])
    return last_per_key(all_intervals, ENROLLMENT_KEY, ["place"]).selectExpr(
        *ENROLLMENT_KEY,
        "CASE WHEN freed > entry THEN 'promoted' WHEN ahead < room THEN 'seated' "
        "WHEN exit IS NULL THEN 'waiting' ELSE 'gave_up' END AS outcome",
        "IF(freed > entry, freed.changed_at, NULL) AS promoted_at",
        "exit IS NULL AND ahead < room AS holds_seat",
        "IF(exit IS NULL AND ahead >= room, ahead - room + 1, NULL) AS position",
    )


@materialized
def _with_ahead_count(stays: DataFrame) -> DataFrame:
    """Add ``ahead``: the number of earlier intervals still open at exit, or after the last event.

    Open-ended intervals are ahead of all later ones, so their count follows from row numbers
    alone. Only closed intervals need to be compared with each other.
    """
    open_intervals, closed_intervals = run_concurrently(
        stays.sparkSession,
        [
            partial(
                number_within, stays.filter(predicate), _QUEUE_KEY, ["place"], "nth"
            )
            for predicate in ("exit IS NULL", "exit IS NOT NULL")
        ],
    )
    closed_intervals = count_earlier(
        closed_intervals, _QUEUE_KEY, "nth", [desc("exit"), "place"], "leave_later"
    )
    return union_all(
        [
            open_intervals.selectExpr(*stays.columns, "nth - 1 AS ahead"),
            closed_intervals.selectExpr(
                *stays.columns, "place - nth + leave_later AS ahead"
            ),
        ]
    )


def _build_waitlist_intervals(db: Registry, offerings: DataFrame) -> DataFrame:
    """Return one row per interval with its ``entry`` and ``exit`` (null if still open).

    Both are structs of event time and id. Stored rows have a null event time, so they sort first.
    """
    snapshot = get_held_seats(db, offerings, "room").selectExpr(
        *ENROLLMENT_KEY, "room", "first_enrollment_id AS change_id", "true AS joins"
    )
    changes = db.existing(db.changes.filter(has_valid_status()), "students").join(
        offerings, _QUEUE_KEY
    )
    events = union_all(
        [snapshot, changes.withColumn("joins", is_enrolled())]
    ).selectExpr(
        "struct(offering_id, student_id) AS seat",
        "struct(changed_at, change_id) AS moment",
        "room",
        "joins",
    )
    events = number_rows(events.distinct(), ["seat", "moment"], "event")
    transitions = with_offset_row(
        events, "event", -1, ["seat", "joins"], "before"
    ).filter("joins <> coalesce(before.seat = seat AND before.joins, false)")
    numbered_transitions = number_rows(transitions.drop("before"), ["event"], "number")
    return (
        with_offset_row(numbered_transitions, "number", 1, ["seat", "moment"], "after")
        .filter("joins")
        .selectExpr(
            "seat.*",
            "room",
            "moment AS entry",
            "IF(after.seat = seat, after.moment, NULL) AS exit",
        )
    )
