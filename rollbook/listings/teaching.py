"""Listings of courses, offerings and their meetings."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
)

from rollbook.functions.labels import format_time_of_day
from rollbook.functions.numbers import or_zero
from rollbook.functions.statuses import is_active
from rollbook.operators.intervals import overlap_join
from rollbook.plans.coursework import get_enrollments, with_demand
from rollbook.plans.meetings import with_meetings
from rollbook.plans.terms import TERM_ORDER, get_offerings_with_term, get_term_offerings
from rollbook.sources.registry import Source, open_registry


def prerequisite_handbook(spark: SparkSession, source: Source) -> DataFrame:
    """List each course-prerequisite pair with the code and title of both courses."""
    db = open_registry(spark, source)
    prereq_courses = db.courses.selectExpr(
        "course_id AS prereq_course_id",
        "course_code AS prereq_code",
        "title AS prereq_title",
    )
    return (
        db.prerequisites.join(db.courses, "course_id")
        .join(prereq_courses, "prereq_course_id")
        .select("course_code", "title", "prereq_code", "prereq_title")
    )


def sections_per_course(spark: SparkSession, source: Source) -> DataFrame:
    """Count total and staffed offerings per course; both are 0 if it was never offered."""
    db = open_registry(spark, source)
    counts = db.offerings.groupBy("course_id").agg(
        count("offering_id").alias("sections"), count("instructor_id").alias("staffed")
    )
    return (
        db.courses.select("course_id", "course_code")
        .join(counts, "course_id", "left")
        .fillna(0)
    )


def section_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Build the registration code for each offering, such as ``CS101-42``."""
    db = open_registry(spark, source)
    code = concat("course_code", lit("-"), col("offering_id").cast("string"))
    return db.offerings.join(db.courses, "course_id").select(
        "offering_id", code.alias("section")
    )


def teaching_assignments(
    spark: SparkSession, source: Source, term_id: int | None = None
) -> DataFrame:
    """List the term's offerings and instructors; the name is null if no instructor matches."""
    db = open_registry(spark, source)
    assignments = get_term_offerings(db, term_id).join(
        db.instructors, "instructor_id", "left"
    )
    return assignments.select("offering_id", "instructor_id", "full_name")


def unstaffed_offerings(spark: SparkSession, source: Source) -> DataFrame:
    """List the offerings that are scheduled in a term but have no instructor."""
    offerings = open_registry(spark, source).offerings
    return offerings.filter(isnull("instructor_id") & isnotnull("term_id"))


def offering_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each offering's share of all enrollment rows, to detect data skew."""
    db = open_registry(spark, source)
    share = try_divide("demand", db.enrollments.agg(count("*")).scalar())
    return with_demand(db, db.ids("course_offerings")).withColumn("share", share)


def class_size_bands(
    spark: SparkSession, source: Source, edges: Sequence[int] = (10, 20, 50, 100)
) -> DataFrame:
    """Count offerings per term, binned by enrollment row count. Lower edges are inclusive."""
    db = open_registry(spark, source)
    size = col("demand")
    bands = {
        f"under_{hi}": (size >= lo) & (size < hi) for lo, hi in pairwise([0, *edges])
    }
    bands[f"from_{edges[-1]}"] = size >= edges[-1]
    offering_sizes = with_demand(db, get_offerings_with_term(db))
    counts = (count_if(condition).alias(name) for name, condition in bands.items())
    return offering_sizes.groupBy("term").agg(*counts)


def unused_credit_seats(
    spark: SparkSession, source: Source, term_id: int | None = None
) -> DataFrame:
    """Compute each offering's unused teaching capacity as empty seats times credits.

    A student who is enrolled or has completed the offering fills one seat.
    """
    db = open_registry(spark, source)
    offerings = get_term_offerings(db, term_id)
    enrollments_by_offering = get_enrollments(db, offerings, is_active()).groupBy(
        "offering_id"
    )
    seats_taken = enrollments_by_offering.agg(
        count_distinct("student_id").alias("taken")
    )
    return (
        offerings.join(seats_taken, "offering_id", "left")
        .withColumn("seats_left", col("capacity") - or_zero("taken"))
        .filter(col("seats_left") > 0)
        .join(db.courses, "course_id")
        .selectExpr(
            "offering_id", "seats_left", "seats_left * credits AS unused_credits"
        )
    )


def contact_hours(spark: SparkSession, source: Source) -> DataFrame:
    """List each offering's credits and weekly class hours; hours are 0 if it has no sessions.

    Sessions that differ only by id are deduplicated.
    """
    db = open_registry(spark, source)
    weekly_hours = (
        db.sessions.filter("start_time < end_time")
        .drop("session_id")
        .distinct()
        .groupBy("offering_id")
        .agg(expr("sum(end_time - start_time) / 3600 AS hours"))
    )
    return (
        db.offerings.join(weekly_hours, "offering_id", "left")
        .join(db.courses, "course_id")
        .select("offering_id", "credits", or_zero("hours").alias("weekly_hours"))
    )


def current_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """List the sessions of the latest term, for room booking."""
    db = open_registry(spark, source)
    latest_term_id = db.terms.agg(max_by("term_id", struct(*TERM_ORDER))).scalar()
    offerings = db.offerings.filter(col("term_id") == latest_term_id)
    return db.sessions.join(offerings, "offering_id", "left_semi").select(
        db.sessions.columns
    )


def printed_timetable(spark: SparkSession, source: Source) -> DataFrame:
    """List every session with its start and end formatted as times of day."""
    return open_registry(spark, source).sessions.withColumns(
        {
            column: format_time_of_day(col(column))
            for column in ("start_time", "end_time")
        }
    )


def class_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each weekly session into one row per date, from the term's start to its end."""
    db = open_registry(spark, source)
    first_date = expr("start_date + pmod(day_of_week - 1 - weekday(start_date), 7)")
    return (
        db.sessions.filter(col("day_of_week").between(1, 7))
        .join(get_offerings_with_term(db), "offering_id")
        .filter(first_date <= col("end_date"))
        .select(
            "session_id",
            explode(sequence(first_date, "end_date", expr("INTERVAL 7 DAYS"))).alias(
                "class_date"
            ),
        )
    )


def doubled_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Find meetings that overlap ``other_sessions`` of the same offering, usually duplicates."""
    db = open_registry(spark, source)
    meetings = with_meetings(db, db.ids("course_offerings")).filter(
        "start_time < end_time"
    )
    join_keys = ["offering_id", "day_of_week"]
    return (
        overlap_join(meetings, meetings, join_keys)
        .groupBy(*join_keys, "start_time_1", "end_time_1")
        .agg(F.sum("session_rows_2") - 1)
        .toDF(*join_keys, "start_time", "end_time", "other_sessions")
        .filter(col("other_sessions") > 0)
    )
