"""Listings for inspecting tables and raw inputs before running a job."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    datediff,
    lit,
    localtimestamp,
)

from rollbook.functions.numbers import or_zero
from rollbook.functions.statuses import is_enrolled
from rollbook.model.policy import ADDED_OFFERING_CAPACITY, INTAKE_TIME
from rollbook.model.tables import ENROLLMENT_KEY
from rollbook.operators.intervals import count_in_ranges
from rollbook.operators.skew import join_aggregates
from rollbook.plans.dumps import extract_table_rows, timestamp_ntz_literal
from rollbook.plans.feed import valid_changes
from rollbook.plans.terms import get_offerings_with_term
from rollbook.sources.registry import Source, open_registry


def stored_table(
    spark: SparkSession, source: Source, table: str = "enrollments"
) -> DataFrame:
    """Read any table or raw input with its declared schema."""
    return open_registry(spark, source)[table]


def dumped_table(
    spark: SparkSession, source: Source, table: str = "enrollments"
) -> DataFrame:
    """Read one table from all dumps with its declared types, skipping records that fail to cast."""
    return extract_table_rows(open_registry(spark, source).load_rows, table).drop(
        "omitted"
    )


def dumped_creation_times(
    spark: SparkSession, source: Source, load_time: datetime = INTAKE_TIME
) -> DataFrame:
    """Preview the ``created_at`` a load would assign to each student, flagging default values."""
    students = extract_table_rows(
        open_registry(spark, source).load_rows, "students", load_time
    )
    is_default = array_contains("omitted", "created_at")
    return students.select(
        "row_id", "load_id", "created_at", is_default.alias("is_default")
    )


def late_registrations(spark: SparkSession, source: Source) -> DataFrame:
    """List valid change feed registrations made after the term's start date, for late fees."""
    db = open_registry(spark, source)
    change_date = col("changed_at").cast("date")
    return (
        valid_changes(db, db.changes.filter(is_enrolled()))
        .join(get_offerings_with_term(db), "offering_id")
        .filter(change_date > col("start_date"))
        .select(
            "change_id",
            *ENROLLMENT_KEY,
            datediff(change_date, "start_date").alias("days_late")
        )
        .distinct()
    )


def planned_capacities(
    spark: SparkSession, source: Source, default_capacity: int = ADDED_OFFERING_CAPACITY
) -> DataFrame:
    """List each plan line's requested capacity, falling back to `default_capacity` if null."""
    capacity = coalesce("capacity", lit(default_capacity)).alias("capacity")
    plan_lines = open_registry(spark, source).term_plans
    return plan_lines.select("plan_id", "term_name", "course_code", capacity).distinct()


def cohort_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Count the existing students in each plan line's id range, to catch a mistyped bound early."""
    db = open_registry(spark, source)
    bounds = ["first_student_id", "last_student_id"]
    plan_lines = db.term_plans.select("plan_id", *bounds).distinct()
    counts = count_in_ranges(
        plan_lines, *bounds, db.ids("students"), "student_id", "students"
    )
    return counts.select("plan_id", "students")


def delete_backlog(
    spark: SparkSession, source: Source, as_of: datetime | None = INTAKE_TIME
) -> DataFrame:
    """Compute each delete request's age in days at `as_of`, or at the current time if None."""
    as_of_ts = localtimestamp() if as_of is None else timestamp_ntz_literal(as_of)
    requests = open_registry(spark, source).delete_requests.select(
        "request_id", "requested_at"
    )
    return requests.distinct().withColumns(
        {"as_of": as_of_ts, "days_waiting": datediff(as_of_ts, "requested_at")}
    )


def delete_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Count the enrollments matching each delete request's student or offering.

    An OR condition has no equi-join key to shuffle on, so this uses inclusion-exclusion: count the
    student and offering matches separately, then subtract the rows that match both.
    """
    db = open_registry(spark, source)
    requests = db.delete_requests.select("request_id", *ENROLLMENT_KEY).distinct()
    keys = {
        "of_student": ["student_id"],
        "of_offering": ["offering_id"],
        "of_both": ENROLLMENT_KEY,
    }
    for count_column, join_key in keys.items():
        counts = db.enrollments.groupBy(join_key).agg(count("*").alias(count_column))
        requests = join_aggregates(requests, counts, join_key, "left")
    affected_count = or_zero("of_student") + or_zero("of_offering") - or_zero("of_both")
    return requests.select("request_id", affected_count.alias("enrollments"))
