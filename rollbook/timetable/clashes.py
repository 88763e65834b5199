"""Schedule conflict detection and conflict-free exam slot assignment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, lit

from rollbook.functions.numbers import or_zero
from rollbook.operators.colouring import greedy_colouring
from rollbook.operators.frames import suffix_columns
from rollbook.operators.intervals import overlap_join
from rollbook.plans.meetings import (
    find_meeting_conflicts,
    get_held_seats,
    with_meetings,
)
from rollbook.plans.terms import (
    build_terms_array,
    get_offerings_with_term,
    get_term_offerings,
    get_term_timetable,
)
from rollbook.sources.registry import Source, open_registry


def instructor_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find double-booked instructors, including across overlapping terms.

    One side of the join is exploded over every term that overlaps its own, so the term can be a
    join key and meetings from different years are never compared. Duplicate meetings are compared
    once, and their session ids are joined back at the end.
    """
    db = open_registry(spark, source)
    offerings = db.existing(get_offerings_with_term(db), "instructors")
    meetings = with_meetings(db, offerings).filter("start_time < end_time")
    terms_overlap = expr(
        "other.start_date <= end_date AND start_date <= other.end_date"
    )
    exploded_meetings = (
        meetings.withColumn(
            "other", explode(build_terms_array(db, "term_id", "start_date", "end_date"))
        )
        .filter(terms_overlap | (col("other.term_id") == col("term_id")))
        .withColumn("term_id", col("other.term_id"))
    )
    pairs = overlap_join(
        meetings, exploded_meetings, ["instructor_id", "term_id", "day_of_week"]
    )
    conflicts = pairs.filter("offering_id_1 < offering_id_2")
    for suffix in ("_1", "_2"):
        sessions = suffix_columns(db.sessions, suffix, keep=["day_of_week"])
        conflicts = conflicts.join(
            sessions, sessions.drop(f"session_id{suffix}").columns
        )
    return conflicts.selectExpr(
        "least(session_id_1, session_id_2) AS session_1",
        "greatest(session_id_1, session_id_2) AS session_2",
        "instructor_id",
        "day_of_week",
        "least(end_time_1, end_time_2) - greatest(start_time_1, start_time_2) AS overlap_seconds",
    )


def conflict_hotspots(
    spark: SparkSession, source: Source, term_id: int | None = None
) -> DataFrame:
    """Find pairs of offerings with schedule conflicts and count the students affected."""
    db = get_term_timetable(open_registry(spark, source), term_id)
    pair_key = ["offering_id_1", "offering_id_2"]
    return (
        find_meeting_conflicts(db, get_held_seats(db, db.offerings))
        .groupBy(*pair_key, "student_id")
        .agg(
            F.sum(col("session_rows_1") * col("session_rows_2")).alias("session_pairs")
        )
        .groupBy(pair_key)
        .agg(count("*"), F.max("session_pairs"))
        .toDF("offering_1", "offering_2", "students_affected", "session_pairs")
    )


def exam_slots(
    spark: SparkSession, source: Source, term_id: int | None = None
) -> DataFrame:
    """Assign each course in the term an exam slot so that no student has two exams at once.

    Uses greedy graph colouring, where courses that share an enrolled student are neighbours. The
    result is deterministic, and no course could take an earlier slot without a conflict.
    """
    db = open_registry(spark, source)
    offerings = db.existing(get_term_offerings(db, term_id), "courses")
    slots = greedy_colouring(
        get_held_seats(db, offerings, "course_id"), "student_id", "course_id"
    )
    return (
        offerings.select("course_id")
        .distinct()
        .join(slots.withColumnRenamed("node", "course_id"), "course_id", "left")
        .select(
            "course_id",
            or_zero("degree").alias("neighbours"),
            coalesce("colour", lit(1)).alias("slot"),
        )
    )
