"""Listings of enrollments and their results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc_nulls_first, isnull, when

from rollbook.functions.labels import letter_grade
from rollbook.functions.numbers import to_hundredths, rounded_mean, rounded_percent
from rollbook.functions.statuses import (
    has_valid_status,
    is_active,
    is_completed,
    is_dropped,
    is_enrolled,
    is_graded,
    is_pass,
)
from rollbook.model.policy import HIGHEST_GRADE, LETTER_POINTS, PASS_MARK
from rollbook.plans.coursework import (
    get_enrollments,
    get_passed_courses,
    get_student_enrollments,
)
from rollbook.plans.terms import get_offerings_with_term_and_course
from rollbook.sources.registry import Source, open_registry

_STUDENT_COURSE_KEY = ["student_id", "course_id"]


def enrollment_details(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich enrollments with term, course and student details, dropping unmatched rows."""
    db = open_registry(spark, source)
    return (
        db.enrollments.join(get_offerings_with_term_and_course(db), "offering_id")
        .join(db.students, "student_id")
        .select(
            "enrollment_id", "term", "course_code", "email", "status", "final_grade"
        )
    )


def active_enrollments(spark: SparkSession, source: Source) -> DataFrame:
    """List the enrollments that count toward attendance (status enrolled or completed)."""
    return open_registry(spark, source).enrollments.filter(is_active())


def failing_grades(
    spark: SparkSession, source: Source, pass_mark: float = PASS_MARK
) -> DataFrame:
    """List completed enrollments graded below the pass mark."""
    enrollments = open_registry(spark, source).enrollments
    return enrollments.filter(is_completed() & (col("final_grade") < pass_mark))


def borderline_grades(
    spark: SparkSession, source: Source, margin: float = 2
) -> DataFrame:
    """List completed enrollments graded within +/- `margin` of the pass mark, for moderation."""
    is_borderline = col("final_grade").between(PASS_MARK - margin, PASS_MARK + margin)
    return open_registry(spark, source).enrollments.filter(
        is_completed() & is_borderline
    )


def ended_without_credit(spark: SparkSession, source: Source) -> DataFrame:
    """List enrollments that ended without credit: dropped, failed or completed with no grade."""
    not_passed = isnull("final_grade") | (col("final_grade") < PASS_MARK)
    enrollments = open_registry(spark, source).enrollments
    return enrollments.filter(is_dropped() | (is_completed() & not_passed))


def enrollment_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Map each enrollment's status and grade to a student-facing outcome label."""
    outcome = (
        when(is_pass(), "passed")
        .when(is_graded(), "failed")
        .when(is_completed(), "awaiting grade")
        .when(is_enrolled(), "in progress")
        .when(is_dropped(), "withdrawn")
        .otherwise("unknown")
    )
    enrollments = open_registry(spark, source).enrollments
    return enrollments.select("enrollment_id", outcome.alias("outcome"))


def grade_sheets(spark: SparkSession, source: Source) -> DataFrame:
    """List completed enrollments for an exam board by course, then descending grade, nulls first."""
    db = open_registry(spark, source)
    return (
        get_enrollments(db, db.offerings.join(db.courses, "course_id"), is_completed())
        .select("course_code", "final_grade", "enrollment_id", "student_id")
        .orderBy("course_code", desc_nulls_first("final_grade"), "enrollment_id")
    )


def whole_marks(spark: SparkSession, source: Source) -> DataFrame:
    """Round grades to integers for certificates, flagging failures that round up to a pass."""
    mark = F.round("final_grade").cast("int")
    graded = open_registry(spark, source).enrollments.filter(is_graded())
    return graded.select(
        "enrollment_id",
        mark.alias("mark"),
        (~is_pass() & (mark >= PASS_MARK)).alias("misleading"),
    )


def rescaled_grades(
    spark: SparkSession, source: Source, full_marks: int = 20
) -> DataFrame:
    """Convert grades to a partner institution's scale, with two decimals, for exchange students."""
    rescaled = (col("final_grade") * full_marks / HIGHEST_GRADE).cast("decimal(7,2)")
    graded = open_registry(spark, source).enrollments.filter(is_graded())
    return graded.select(
        "enrollment_id", "final_grade", rescaled.alias("rescaled_grade")
    )


def grade_point_averages(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each student's credit-weighted GPA from letter grades on a four-point scale."""
    db = open_registry(spark, source)
    values_sql = ", ".join(map(str, LETTER_POINTS.items()))
    points_lookup = spark.sql(f"VALUES {values_sql} AS scale(letter, points)")
    offerings = db.offerings.join(db.courses.filter(col("credits") > 0), "course_id")
    weighted_points = F.sum(col("credits").cast("bigint") * col("points") * 100)
    averages = (
        get_enrollments(db, offerings, is_graded())
        .withColumn("letter", letter_grade(col("final_grade")))
        .join(points_lookup, "letter")
        .groupBy("student_id")
        .agg(rounded_mean(weighted_points, F.sum("credits"), digits=3).alias("gpa"))
    )
    return db.existing(averages, "students")


def courses_passed(spark: SparkSession, source: Source) -> DataFrame:
    """List the distinct student-course pairs with a passing grade."""
    db = open_registry(spark, source)
    return db.existing(get_passed_courses(db), "courses", "students")


def outstanding_failures(spark: SparkSession, source: Source) -> DataFrame:
    """List student-course pairs with a failing grade and no pass, to estimate retake demand."""
    db = open_registry(spark, source)
    offerings = db.existing(db.offerings, "courses")
    failed = get_student_enrollments(db, offerings, is_graded() & ~is_pass()).select(
        _STUDENT_COURSE_KEY
    )
    return failed.distinct().join(
        get_passed_courses(db), _STUDENT_COURSE_KEY, "left_anti"
    )


def probation_list(
    spark: SparkSession, source: Source, min_failures: int = 2
) -> DataFrame:
    """List the students with at least `min_failures` outstanding failures, and the credits owed."""
    db = open_registry(spark, source)
    failure_totals = (
        outstanding_failures(spark, db)
        .join(db.courses, "course_id")
        .groupBy("student_id")
        .agg(count("*").alias("failed_courses"), F.sum("credits").alias("credits_owed"))
    )
    return failure_totals.filter(col("failed_courses") >= min_failures)


def offering_averages(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each offering's mean grade, exact to two decimal places."""
    db = open_registry(spark, source)
    mean = rounded_mean(F.sum(to_hundredths("final_grade")), count("*"))
    means = (
        db.enrollments.filter(is_graded())
        .groupBy("offering_id")
        .agg(mean.alias("avg_grade"))
    )
    return db.existing(means, "course_offerings")


def drop_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each course's drop rate as a percentage of its enrollments with a valid status."""
    db = open_registry(spark, source)
    return (
        get_enrollments(db, db.existing(db.offerings, "courses"), has_valid_status())
        .groupBy("course_id")
        .agg(rounded_percent(count_if(is_dropped()), count("*")).alias("drop_rate_pct"))
    )


def status_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Count enrollments by raw status value, to estimate how much data needs cleaning."""
    enrollments = open_registry(spark, source).enrollments
    return enrollments.groupBy("status").agg(count("*").alias("enrollments"))
