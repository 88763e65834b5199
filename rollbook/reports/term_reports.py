"""The six standard reports for a single term.

Each report covers `term_id`, which defaults to the latest term by start date, then by id. If there
is no such term, the report is empty but keeps its schema. For a scoped registry, each scope is
reported separately, with the scope columns first.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr

from rollbook.functions.labels import format_time_of_day, fullness, letter_grade
from rollbook.functions.numbers import (
    to_hundredths,
    rounded_mean,
    rounded_percent,
    sum_or_zero,
)
from rollbook.functions.statuses import (
    is_active,
    is_completed,
    is_dropped,
    is_enrolled,
    is_graded,
    is_pass,
)
from rollbook.model.policy import NEAR_MARGIN, PASS_MARK
from rollbook.operators.skew import repeat_rows
from rollbook.plans.coursework import (
    get_enrollments,
    find_unmet_prerequisites,
    with_seats_left,
)
from rollbook.plans.meetings import find_meeting_conflicts, get_held_seats
from rollbook.plans.terms import get_term_offerings, get_term_timetable
from rollbook.sources.registry import Source, open_registries

# Maps each letter grade to the report column that holds its count.
BAND_COLUMNS = {
    "A": "a_90_100",
    "B": "b_80_89",
    "C": "c_70_79",
    "D": "d_60_69",
    "F": "f_below_60",
}

_CONTACT_COLUMNS = ("student_id", "first_name", "last_name", "email")


def enrollment_ranking(
    spark: SparkSession, source: Source, term_id: int | None = None
) -> DataFrame:
    """Rank the term's courses by enrollment count, with a breakdown by status.

    Counts are summed across a course's offerings, and an offered course with no enrollments shows
    zeros. The total includes rows with a null or invalid status, so it can exceed the sum of the
    three status counts.
    """
    db = open_registries(spark, source)
    counts = {
        "total_enrollments": F.count("*"),
        "currently_enrolled": count_if(is_enrolled()),
        "completed": count_if(is_completed()),
        "dropped": count_if(is_dropped()),
    }
    offering_counts = db.enrollments.groupBy(db.key("offering_id")).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return (
        get_term_offerings(db, term_id)
        .join(offering_counts, db.key("offering_id"), "left")
        .groupBy(db.key("course_id", "term"))
        .agg(*(sum_or_zero(name).alias(name) for name in counts))
        .join(db.courses, db.key("course_id"))
        .select(*db.scope, "term", "course_code", "title", *counts)
        .orderBy(*db.scope, desc("total_enrollments"), "course_code")
    )


def instructor_workload(
    spark: SparkSession, source: Source, term_id: int | None = None
) -> DataFrame:
    """Total each instructor's offerings, credit hours and weekly sessions, highest workload first.

    Rows are grouped by name, so instructors with the same name are combined. Credits are counted
    once per offering.
    """
    db = open_registries(spark, source)
    session_counts = db.sessions.groupBy(db.key("offering_id")).agg(
        F.count("*").alias("sessions")
    )
    return (
        get_term_offerings(db, term_id)
        .join(session_counts, db.key("offering_id"), "left")
        .join(db.courses, db.key("course_id"))
        .join(db.instructors, db.key("instructor_id"))
        .groupBy(*db.key("term"), col("full_name").alias("instructor"))
        .agg(
            F.count("*").alias("offerings_taught"),
            F.sum("credits").alias("total_credit_hours"),
            sum_or_zero("sessions").alias("total_sessions"),
        )
        .orderBy(
            *db.scope, desc("total_credit_hours"), desc("total_sessions"), "instructor"
        )
    )


def grade_distribution(
    spark: SparkSession,
    source: Source,
    term_id: int | None = None,
    pass_mark: float = PASS_MARK,
) -> DataFrame:
    """Compute each course's pass rate, five grade bands and mean grade from graded completions."""
    db = open_registries(spark, source)
    course_stats = (
        get_enrollments(db, get_term_offerings(db, term_id), is_graded())
        .withColumn("letter", letter_grade(col("final_grade")))
        .groupBy(db.key("course_id"))
        .agg(
            F.count("*").alias("completed_count"),
            rounded_percent(count_if(is_pass(pass_mark)), F.count("*")).alias(
                "pass_rate_pct"
            ),
            *(
                count_if(col("letter") == letter).alias(band)
                for letter, band in BAND_COLUMNS.items()
            ),
            rounded_mean(F.sum(to_hundredths("final_grade")), F.count("*")).alias(
                "avg_grade"
            ),
        )
    )
    metric_columns = [
        "completed_count",
        "pass_rate_pct",
        *BAND_COLUMNS.values(),
        "avg_grade",
    ]
    return (
        course_stats.join(db.courses, db.key("course_id"))
        .select(*db.scope, "course_code", "title", *metric_columns)
        .orderBy(*db.scope, desc("completed_count"), "course_code")
    )


def prerequisite_violations(
    spark: SparkSession,
    source: Source,
    term_id: int | None = None,
    pass_mark: float = PASS_MARK,
) -> DataFrame:
    """Find students taking a course without having passed one of its direct prerequisites.

    A pass in any term, including this one, satisfies a prerequisite regardless of failed attempts.
    Violations are reported per enrollment, so a student in two sections of a course appears twice.
    """
    db = open_registries(spark, source)
    active_enrollments = get_enrollments(
        db, get_term_offerings(db, term_id), is_active()
    )
    course_columns = (
        "enrolled_course",
        "enrolled_course_title",
        "missing_prereq",
        "missing_prereq_title",
    )
    return (
        find_unmet_prerequisites(db, active_enrollments, pass_mark)
        .join(db.students, db.key("student_id"))
        .orderBy(
            *db.scope,
            "enrolled_course",
            "student_id",
            "missing_prereq",
            "enrollment_id",
        )
        .select(*db.scope, "term", *_CONTACT_COLUMNS, *course_columns)
    )


def schedule_conflicts(
    spark: SparkSession, source: Source, term_id: int | None = None
) -> DataFrame:
    """Find overlapping sessions in each enrolled student's weekly schedule.

    Back-to-back sessions and sessions of the same offering are not conflicts. The ``_1`` columns
    describe the offering with the lower id. Duplicate enrollments or sessions yield duplicate rows.
    """
    db = get_term_timetable(open_registries(spark, source), term_id)
    seats = get_held_seats(db, db.offerings, "term", "course_id")
    conflicts = find_meeting_conflicts(db, seats).join(
        db.students, db.key("student_id")
    )
    for side in (1, 2):
        course_codes = db.courses.selectExpr(
            *db.scope, f"course_id AS course_id_{side}", f"course_code AS course_{side}"
        )
        conflicts = conflicts.join(course_codes, db.key(f"course_id_{side}"))
    times = {
        f"{bound}_{side}": format_time_of_day(col(f"{bound}_time_{side}"))
        for side in (1, 2)
        for bound in ("start", "end")
    }
    conflict_counts = conflicts.select(
        *db.scope,
        col("term_1").alias("term"),
        *_CONTACT_COLUMNS,
        "day_of_week",
        "course_1",
        "course_2",
        *(time.alias(name) for name, time in times.items()),
        expr("seat_rows_1 * session_rows_1 * seat_rows_2 * session_rows_2 AS copies"),
    )
    return (
        repeat_rows(conflict_counts, "copies", index="copy")
        .orderBy(
            *db.scope,
            "student_id",
            "day_of_week",
            *times,
            "course_1",
            "course_2",
            "copy",
        )
        .drop("copies", "copy")
    )


def capacity_status(
    spark: SparkSession,
    source: Source,
    term_id: int | None = None,
    near_margin: int = NEAR_MARGIN,
) -> DataFrame:
    """Return each offering's remaining seats and capacity status, fewest remaining seats first.

    Offerings with a missing course or instructor are excluded.
    """
    db = open_registries(spark, source)
    return (
        with_seats_left(db, get_term_offerings(db, term_id))
        .join(db.courses, db.key("course_id"))
        .join(db.instructors, db.key("instructor_id"))
        .select(
            *db.scope,
            "term",
            "course_code",
            "title",
            col("full_name").alias("instructor"),
            "capacity",
            "enrolled_now",
            "seats_left",
            fullness(col("seats_left"), near_margin).alias("capacity_status"),
        )
        .orderBy(*db.scope, "seats_left", "course_code")
    )


TERM_REPORTS = (
    enrollment_ranking,
    instructor_workload,
    grade_distribution,
    prerequisite_violations,
    schedule_conflicts,
    capacity_status,
)
