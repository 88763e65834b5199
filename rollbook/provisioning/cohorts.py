"""Cohort enrollment jobs. A cohort is the range of student ids specified by a plan line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from rollbook.functions.numbers import or_zero
from rollbook.functions.statuses import is_completed
from rollbook.model.policy import COMPLETED
from rollbook.model.tables import GRADE_TYPE, ENROLLMENT_KEY
from rollbook.operators.intervals import range_join
from rollbook.operators.merge import (
    KEPT,
    filter_new_keys,
    assign_ids,
    first_per_key,
    upsert,
)
from rollbook.plans.editing import Edit
from rollbook.plans.terms import get_offerings_with_term_and_course, get_reporting_term
from rollbook.sources.registry import Registry, Source, open_registry
from rollbook.sources.scratch import materialize


def enroll_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Expand each plan line's student id range into enrollments for the matching offerings.

    The full cohort is enrolled in every section of the course and term. The result is neither
    validated nor written.
    """
    db = open_registry(spark, source)
    return expand_cohorts(db, db.term_plans, get_offerings_with_term_and_course(db))


def append_cohorts(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Backfill completed enrollments by cohort, rejecting a whole cohort if any row conflicts.

    A row conflicts if its key already exists or appears in an earlier plan line. Appended rows get
    new ids and are logged with their ``plan_id`` in ``cohort_enrollments``. Returns the candidate,
    conflicting and appended row counts for each plan line.
    """
    edit = Edit(spark, source, output_dir)
    db = edit.db
    plan_lines = db.term_plans.filter(is_completed())
    candidates = materialize(
        expand_cohorts(db, plan_lines, get_offerings_with_term_and_course(db))
    )
    insertable = materialize(
        filter_new_keys(
            first_per_key(candidates, ENROLLMENT_KEY, ["plan_id"]),
            db.enrollments,
            ENROLLMENT_KEY,
        )
    )
    conflict_counts = materialize(
        plan_lines.select("plan_id")
        .distinct()
        .join(_count_by_line(candidates, "offered"), "plan_id", "left")
        .join(_count_by_line(insertable, "free"), "plan_id", "left")
        .select(
            "plan_id",
            or_zero("offered").alias("rows_offered"),
            (or_zero("offered") - or_zero("free")).alias("conflicts"),
        )
    )
    accepted_lines = conflict_counts.filter(col("conflicts") == 0)
    new_enrollments = assign_ids(
        insertable.join(accepted_lines, "plan_id", "left_semi"),
        db.enrollments,
        "enrollment_id",
        ["plan_id", *ENROLLMENT_KEY],
    )
    join_keys = ["enrollment_id", *ENROLLMENT_KEY]
    release = edit.publish(
        append={"enrollments": new_enrollments},
        logs={"cohort_enrollments": new_enrollments[[*join_keys, "plan_id"]]},
    )
    published = release["cohort_enrollments"].join(
        release["enrollments"], join_keys, "left_semi"
    )
    appended_counts = _count_by_line(published, "rows_appended")
    return conflict_counts.join(appended_counts, "plan_id", "left").fillna(
        {"rows_appended": 0}
    )


def seed_cohort_grades(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    latest_base: int = 55,
    latest_span: int = 45,
    earlier_base: int = 70,
    earlier_span: int = 25,
) -> DataFrame:
    """Seed a test registry by upserting synthetic grades for cohorts planned as completed.

    Each grade is ``base + student_id % span``, so it varies within a cohort and is deterministic.
    By default only the latest term has failing grades. Returns each enrollment key with its grade
    and whether it was ``inserted`` or ``updated``.
    """
    edit = Edit(spark, source, output_dir)
    db = edit.db
    student_id = col("student_id")
    is_latest_term = col("term_id") == get_reporting_term(db).term_id
    grade = when(is_latest_term, latest_base + student_id % latest_span).otherwise(
        earlier_base + student_id % earlier_span
    )
    grades = materialize(
        expand_cohorts(
            db,
            db.term_plans.filter(is_completed()),
            get_offerings_with_term_and_course(db),
        )
        .join(db.offerings, "offering_id")
        .select(
            *ENROLLMENT_KEY,
            lit(COMPLETED).alias("status"),
            grade.cast(GRADE_TYPE).alias("final_grade")
        )
        .distinct()
    )
    merged = upsert(
        db.enrollments,
        grades,
        ENROLLMENT_KEY,
        ["status", "final_grade"],
        "enrollment_id",
        ENROLLMENT_KEY,
    )
    seeded = merged.filter(col("outcome") != KEPT).select(
        *ENROLLMENT_KEY, "final_grade", "outcome"
    )
    release = edit.publish(
        {"enrollments": merged}, reports={"seeded_grades": seeded.distinct()}
    )
    return release["seeded_grades"]


def expand_cohorts(
    db: Registry, plan_lines: DataFrame, offerings: DataFrame
) -> DataFrame:
    """Return one row per distinct plan line, matching offering and existing student in its range.

    `offerings` maps each ``offering_id`` to its ``term`` name and ``course_code``.
    """
    range_columns = ["first_student_id", "last_student_id"]
    join_keys = ["term", "course_code"]
    cohorts = (
        plan_lines.withColumnRenamed("term_name", "term")
        .select("plan_id", *join_keys, *range_columns, "status", "final_grade")
        .distinct()
        .join(offerings.select("offering_id", *join_keys), join_keys)
    )
    members = range_join(cohorts, *range_columns, db.ids("students"), "student_id")
    return members.select("plan_id", *ENROLLMENT_KEY, "status", "final_grade")


def _count_by_line(df: DataFrame, count_column: str) -> DataFrame:
    return df.groupBy("plan_id").agg(count("*").alias(count_column))
