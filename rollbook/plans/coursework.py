"""Queries for enrollments, passed courses and prerequisites."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from rollbook.functions.numbers import or_zero
from rollbook.functions.statuses import is_active, is_enrolled, is_pass
from rollbook.model.policy import PASS_MARK
from rollbook.operators.merge import filter_matching_keys
from rollbook.operators.skew import join_aggregates, repartition_by_row_count
from rollbook.plans.terms import TERM_ORDER, get_offerings_with_term
from rollbook.sources.registry import Registry
from rollbook.sources.scratch import materialize


def get_enrollments(db: Registry, offerings: DataFrame, condition: Column) -> DataFrame:
    """Return enrollments matching `condition` joined to `offerings`, with the columns of both."""
    return db.enrollments.filter(condition).join(offerings, db.key("offering_id"))


def get_student_enrollments(
    db: Registry, offerings: DataFrame, condition: Column
) -> DataFrame:
    """Return the result of `get_enrollments` for existing students only."""
    return db.existing(get_enrollments(db, offerings, condition), "students")


def repartition_by_student(db: Registry, enrollments: DataFrame) -> DataFrame:
    """Drop enrollments with a null ``student_id`` and repartition large inputs by student."""
    non_null_df = enrollments.filter(isnotnull("student_id"))
    return repartition_by_row_count(
        non_null_df, db.key("student_id"), db.enrollments.count()
    )


def with_demand(db: Registry, offerings: DataFrame) -> DataFrame:
    """Add ``demand``, the number of enrollment rows per offering, regardless of status."""
    return _with_row_count(db, offerings, db.enrollments, "demand")


def compute_course_demand(db: Registry) -> DataFrame:
    """Count ``sections`` and sum ``demand`` for each existing course and term with an offering."""
    return (
        with_demand(db, db.existing(get_offerings_with_term(db), "courses"))
        .groupBy("course_id", *TERM_ORDER)
        .agg(count("*").alias("sections"), F.sum("demand").alias("demand"))
    )


def with_seats_left(db: Registry, offerings: DataFrame) -> DataFrame:
    """Add ``enrolled_now`` (enrollment rows holding a seat) and ``seats_left`` (may be negative)."""
    counted_df = _with_row_count(
        db, offerings, db.enrollments.filter(is_enrolled()), "enrolled_now"
    )
    return counted_df.withColumn("seats_left", col("capacity") - col("enrolled_now"))


def _with_row_count(
    db: Registry, offerings: DataFrame, df: DataFrame, count_col: str
) -> DataFrame:
    """Add each offering's row count in `df` as `count_col`.

    Aggregating before the join reduces a hot offering to one row per task.
    """
    counts = df.groupBy(db.key("offering_id")).agg(count("*").alias(count_col))
    return offerings.join(counts, db.key("offering_id"), "left").withColumn(
        count_col, or_zero(count_col)
    )


def get_passed_courses(db: Registry, pass_mark: float = PASS_MARK) -> DataFrame:
    """Return the distinct ``student_id`` and ``course_id`` pairs with a pass in any term."""
    passed_df = get_enrollments(db, db.offerings, is_pass(pass_mark))
    return passed_df.select(db.key("student_id", "course_id")).distinct()


def get_passed_prerequisites(db: Registry, pass_mark: float = PASS_MARK) -> DataFrame:
    """Return `get_passed_courses` for prerequisites only, with the id as ``prereq_course_id``."""
    prereq_ids = db.prerequisites.selectExpr(*db.scope, "prereq_course_id AS course_id")
    prereq_db = db.with_tables(
        course_offerings=filter_matching_keys(
            db.offerings, prereq_ids, prereq_ids.columns
        )
    )
    return get_passed_courses(prereq_db, pass_mark).withColumnRenamed(
        "course_id", "prereq_course_id"
    )


def find_unmet_prerequisites(
    db: Registry, student_courses: DataFrame, pass_mark: float = PASS_MARK
) -> DataFrame:
    """Return each `student_courses` row once per direct prerequisite the student hasn't passed.

    Both courses must exist. Their codes are added as ``enrolled_course`` and ``missing_prereq``,
    each with a matching ``_title`` column.
    """

    def alias_courses(id_column: str, label: str) -> DataFrame:
        return db.courses.selectExpr(
            *db.scope,
            f"course_id AS {id_column}",
            f"course_code AS {label}",
            f"title AS {label}_title",
        )

    required_df = student_courses.join(db.prerequisites, db.key("course_id"))
    passed_df = get_passed_prerequisites(db, pass_mark)
    return (
        join_aggregates(required_df, passed_df, passed_df.columns, "left_anti")
        .join(alias_courses("course_id", "enrolled_course"), db.key("course_id"))
        .join(
            alias_courses("prereq_course_id", "missing_prereq"),
            db.key("prereq_course_id"),
        )
    )


def get_course_choices(db: Registry, offerings: DataFrame) -> DataFrame:
    """Return the distinct student, term and course combinations with an active enrollment.

    Only existing students and courses are included. `offerings` must have the `TERM_ORDER` columns.
    """
    active_df = repartition_by_student(
        db, get_enrollments(db, db.existing(offerings, "courses"), is_active())
    )
    choices = active_df.select("student_id", *TERM_ORDER, "course_id").distinct()
    return materialize(db.existing(choices, "students"))
