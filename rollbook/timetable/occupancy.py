"""Weekly student load and campus occupancy metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    explode,
    getbit,
    isnotnull,
    lit,
    sequence,
)

from rollbook.functions.numbers import sum_or_zero
from rollbook.functions.statuses import is_enrolled
from rollbook.operators.frames import union_all
from rollbook.operators.intervals import assign_interval_groups
from rollbook.plans.coursework import get_enrollments
from rollbook.plans.meetings import get_held_seats, with_meetings
from rollbook.plans.terms import get_term_timetable
from rollbook.sources.registry import Source, open_registry

HALF_HOUR_SECONDS = 1800
_SLOTS_PER_DAY = 48
_IS_VALID_MEETING = "day_of_week BETWEEN 1 AND 7 AND start_time < end_time"


def student_weekly_load(
    spark: SparkSession, source: Source, term_id: int | None = None
) -> DataFrame:
    """Compute each student's class time and idle time per day of the week.

    Overlapping or adjacent meetings are merged into one block, so overlapping time counts once.
    """
    db = get_term_timetable(open_registry(spark, source), term_id)
    student_day_key = ["student_id", "day_of_week"]
    meetings_by_start = (
        with_meetings(db, get_held_seats(db, db.offerings))
        .filter(_IS_VALID_MEETING)
        .groupBy(*student_day_key, "start_time")
        .agg(
            F.max("end_time").alias("end_time"), F.sum("session_rows").alias("meetings")
        )
    )
    blocks = (
        assign_interval_groups(
            meetings_by_start, student_day_key, "start_time", "end_time"
        )
        .groupBy(*student_day_key, "run")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("meetings").alias("meetings"),
        )
    )
    busy_seconds = F.sum(col("end_time") - col("start_time"))
    return blocks.groupBy(student_day_key).agg(
        F.sum("meetings").alias("meetings"),
        count("*").alias("blocks"),
        busy_seconds.alias("busy_seconds"),
        (F.max("end_time") - F.min("start_time") - busy_seconds).alias("idle_seconds"),
    )


def weekly_occupancy(
    spark: SparkSession, source: Source, term_id: int | None = None
) -> DataFrame:
    """Count active sessions and distinct students in class for each half-hour slot of the week.

    A day's 48 slots are encoded as a bitmask. A student's daily mask is the bitwise OR of their
    session masks, so overlaps count once without exploding to a row per student and slot.
    """
    db = get_term_timetable(open_registry(spark, source), term_id)
    slot_mask_expr = (
        f"shiftleft(2L, int((end_time - 1) div {HALF_HOUR_SECONDS})) "
        f"- shiftleft(1L, int(start_time div {HALF_HOUR_SECONDS}))"
    )
    sessions = db.sessions.filter(_IS_VALID_MEETING).selectExpr(
        "offering_id", "day_of_week", f"{slot_mask_expr} AS slots"
    )
    combined_mask = bit_or("slots").alias("slots")
    offering_days = sessions.groupBy("offering_id", "day_of_week").agg(combined_mask)
    student_days = (
        get_enrollments(db, offering_days, is_enrolled() & isnotnull("student_id"))
        .groupBy("student_id", "day_of_week")
        .agg(combined_mask)
    )
    mask_key = ["day_of_week", "slots"]
    mask_counts = [
        sessions.groupBy(mask_key).agg(count("*").alias("sessions")),
        student_days.groupBy(mask_key).agg(count("*").alias("headcount")),
        spark.range(1, 8, numPartitions=1).selectExpr(
            "int(id) AS day_of_week", "-1L AS slots"
        ),
    ]
    return (
        union_all(mask_counts)
        .withColumn("slot", explode(sequence(lit(0), lit(_SLOTS_PER_DAY - 1))))
        .filter(getbit("slots", "slot") == 1)
        .groupBy("day_of_week", (col("slot") * HALF_HOUR_SECONDS).alias("slot_start"))
        .agg(
            sum_or_zero("sessions").alias("sessions"),
            sum_or_zero("headcount").alias("headcount"),
        )
    )
