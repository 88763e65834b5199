"""Iteratively reassign students between sections of a course until no improving move remains."""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, desc, xxhash64

from rollbook.functions.numbers import or_zero
from rollbook.model.tables import ENROLLMENT_KEY
from rollbook.operators.frames import union_all
from rollbook.operators.merge import last_per_key, filter_matching_keys
from rollbook.operators.numbering import number_within
from rollbook.operators.skew import join_aggregates, tiled_join
from rollbook.plans.meetings import (
    find_seat_conflicts,
    filter_feasible_alternatives,
    get_held_seats,
    get_open_sections,
)
from rollbook.plans.terms import get_term_timetable
from rollbook.session import run_concurrently, create_no_broadcast_session
from rollbook.sources.registry import Registry, Source, open_registry
from rollbook.sources.scratch import (
    discard,
    transfer_to_session,
    materialize,
    materialized,
    replace_checkpoint,
)

_COURSE_PATTERN_KEY = ["course_id", "pattern"]


@materialized
def resection_students(
    spark: SparkSession, source: Source, term_id: int | None = None
) -> DataFrame:
    """Plan moves between sections of a course to resolve conflicts and reduce over-enrollment.

    A student moves only to a section with a free seat that fits their schedule, and only if that
    resolves a conflict or frees a seat in an over-capacity section, so every move is a strict
    improvement. Each iteration uses the seats and times freed by the previous one, until no such
    move remains. A seat is one existing student with status ``enrolled``; duplicates count once.

    Returns the moves with their ``reason``, to be applied in ``step`` order.
    """
    db = get_term_timetable(open_registry(spark, source), term_id)
    db = db.with_tables(schedule_sessions=materialize(db.sessions))
    offerings = _enrich_offerings(db)
    course_columns = ["course_id", "siblings"]
    seats = materialize(
        get_held_seats(db, offerings, *course_columns).select(
            *ENROLLMENT_KEY, *course_columns
        )
    )
    sections = _update_seats_left(
        offerings.selectExpr(
            "offering_id", *_COURSE_PATTERN_KEY, "greatest(capacity, 0) AS seats_left"
        ),
        seats.selectExpr("offering_id", "1 AS arrivals"),
    )

    # Each iteration joins the term's tables dozens of times, so disable broadcast joins to keep
    # them on the executors.
    no_broadcast_spark = create_no_broadcast_session(spark)
    db = Registry(
        {"schedule_sessions": transfer_to_session(db.sessions, no_broadcast_spark)}
    )
    seats = transfer_to_session(seats, no_broadcast_spark)
    sections = transfer_to_session(sections, no_broadcast_spark)
    moves_by_step = []
    for step in count(1):
        seats_to_move, open_sections = run_concurrently(
            spark,
            [
                partial(_find_seats_to_move, db, seats, sections),
                partial(_rank_open_sections, sections),
            ],
        )
        proposed_moves = _select_best_moves(
            db, seats_to_move, seats, open_sections, step
        )
        if proposed_moves.isEmpty():
            break
        moves_by_step.append(_approve_moves(proposed_moves))
        deltas = moves_by_step[-1].selectExpr(
            "stack(2, alternative_id, 1, offering_id, -1) AS (offering_id, arrivals)"
        )
        # Moves never cause conflicts or over-enrollment, so later iterations can skip students
        # with no seats to move.
        seats, sections = run_concurrently(
            spark,
            [
                partial(_apply_moves, seats, seats_to_move, moves_by_step[-1]),
                partial(_update_seats_left, sections, deltas),
            ],
        )
        discard(seats_to_move, open_sections, proposed_moves)
    return union_all(
        transfer_to_session(moves, spark) for moves in [*moves_by_step, proposed_moves]
    ).selectExpr(
        "step",
        "student_id",
        "course_id",
        "offering_id AS from_offering_id",
        "alternative_id AS to_offering_id",
        "IF(clashes > 0, 'clash', 'overfull') AS reason",
    )


@materialized
def _enrich_offerings(db: Registry) -> DataFrame:
    """Add the course's section count (``siblings``) and a hash of the meeting times (``pattern``)."""
    time_columns = ["day_of_week", "start_time", "end_time"]
    meetings = db.sessions.select("offering_id", *time_columns).dropna().distinct()
    patterns = meetings.groupBy("offering_id").agg(
        bit_xor(xxhash64(*time_columns)).alias("pattern")
    )
    section_counts = db.offerings.groupBy("course_id").agg(
        F.count("*").alias("siblings")
    )
    offerings = db.offerings.join(patterns, "offering_id", "left").fillna(
        {"pattern": 0}
    )
    return join_aggregates(offerings, section_counts, "course_id", "left")


@materialized
def _rank_open_sections(sections: DataFrame) -> DataFrame:
    """Return the open sections with a row number (``place``) within each course and pattern."""
    return number_within(
        get_open_sections(sections, "pattern"),
        _COURSE_PATTERN_KEY,
        ["alternative_id"],
        "place",
    )


@materialized
def _find_seats_to_move(
    db: Registry, seats: DataFrame, sections: DataFrame
) -> DataFrame:
    """Return seats in multi-section courses that have ``clashes`` or ``excess`` section enrollment."""
    over_capacity = sections.filter("seats_left < 0").selectExpr(
        "offering_id", "-seats_left AS excess"
    )
    return (
        seats.filter(col("siblings") > 1)
        .join(over_capacity, "offering_id", "left")
        .join(find_seat_conflicts(db, seats), ENROLLMENT_KEY, "left")
        .dropna("all", subset=["excess", "clashes"])
        .fillna(0, ["excess", "clashes"])
    )


@materialized
def _select_best_moves(
    db: Registry, troubled: DataFrame, seats: DataFrame, vacancies: DataFrame, step: int
) -> DataFrame:
    """Select the single best move per student, so that no two moves can conflict with each other.

    Each seat in `troubled` is joined to every open meeting pattern of its course. Sections with
    the same pattern fit the same schedules, so it is enough to sample one more section per pattern
    than the student already holds in the course.
    """
    student_course_key = ["student_id", "course_id"]
    held_counts = seats.groupBy(student_course_key).agg(F.count("*").alias("held"))
    pattern_counts = vacancies.groupBy(_COURSE_PATTERN_KEY).agg(
        F.count("*").alias("places")
    )
    candidates = (
        tiled_join(
            join_aggregates(troubled, held_counts, student_course_key),
            pattern_counts,
            ["course_id"],
        )
        .selectExpr("*", "explode(sequence(1, least(held + 1, places))) AS draw")
        .selectExpr("*", f"pmod(hash(student_id, {step}) + draw, places) + 1 AS place")
        .join(vacancies, [*_COURSE_PATTERN_KEY, "place"])
    )
    feasible_moves = filter_feasible_alternatives(db, candidates, seats).selectExpr(
        "*",
        f"{step} AS step",
        "2 * clashes + int(excess > 0) AS gain",
        f"xxhash64(student_id, offering_id, alternative_id, {step}) AS lot",
    )
    return last_per_key(feasible_moves, ["student_id"], ["gain", "lot"])


@materialized
def _approve_moves(wishes: DataFrame) -> DataFrame:
    """Approve moves by descending gain while the target has seats and the move is still needed.

    If moves that resolve conflicts oversubscribe a section, the course's capacity-only moves are
    deferred, keeping its other seats free for the rejected students to retry.
    """
    oversubscribed_courses = (
        wishes.filter("clashes > 0")
        .groupBy("course_id", "alternative_id", "seats_left")
        .count()
        .filter("count > seats_left")
        .selectExpr("course_id", "0L AS clashes")
        .distinct()
    )
    priority_order = [desc("gain"), "lot", "student_id"]
    eligible_moves = join_aggregates(
        wishes, oversubscribed_courses, oversubscribed_courses.columns, "left_anti"
    )
    ranked_by_source = number_within(
        eligible_moves, ["offering_id"], priority_order, "departure"
    )
    needed_moves = ranked_by_source.filter("clashes > 0 OR departure <= excess")
    ranked_by_target = number_within(
        needed_moves, ["alternative_id"], priority_order, "arrival"
    )
    return ranked_by_target.filter("arrival <= seats_left")


def _apply_moves(seats: DataFrame, troubled: DataFrame, moves: DataFrame) -> DataFrame:
    """Filter `seats` to the students in `troubled` and apply `moves`."""
    return replace_checkpoint(
        seats,
        filter_matching_keys(seats, troubled, ["student_id"])
        .join(moves.select(*ENROLLMENT_KEY, "alternative_id"), ENROLLMENT_KEY, "left")
        .withColumn("offering_id", coalesce("alternative_id", "offering_id"))
        .select(seats.columns),
    )


def _update_seats_left(sections: DataFrame, traffic: DataFrame) -> DataFrame:
    """Subtract the net ``arrivals`` in `traffic` from each section's ``seats_left``."""
    net_deltas = traffic.groupBy("offering_id").agg(F.sum("arrivals").alias("arrivals"))
    return replace_checkpoint(
        sections,
        sections.join(net_deltas, "offering_id", "left")
        .withColumn("seats_left", col("seats_left") - or_zero("arrivals"))
        .drop("arrivals"),
    )
