"""Grading analytics: distributions, quantiles, retakes, instructor gaps and audit samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    max_by,
    min_by,
    percentile,
    percentile_approx,
    row_number,
    stddev_samp,
    when,
    xxhash64,
)

from rollbook.functions.numbers import to_hundredths, rounded_mean
from rollbook.functions.statuses import is_graded, is_pass
from rollbook.operators.merge import filter_matching_keys
from rollbook.operators.numbering import number_within
from rollbook.operators.skew import join_aggregates
from rollbook.plans.coursework import get_enrollments, get_student_enrollments
from rollbook.plans.terms import TERM_ORDER, get_offerings_with_term
from rollbook.sources.registry import Registry, Source, open_registry
from rollbook.sources.scratch import materialize

PERCENTILES = (5, 10, 25, 50, 75, 90, 95)


def grade_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact, interpolated grade quartiles and the sample standard deviation per course.

    ``percentile`` keeps one counter per distinct grade, so memory doesn't grow with course size.
    """
    grade = col("final_grade")
    return (
        _get_graded_completions(open_registry(spark, source), "courses")
        .groupBy("course_id")
        .agg(
            count("*").alias("graded"),
            percentile(grade, [0.25, 0.5, 0.75]).alias("quartiles"),
            stddev_samp(grade).alias("grade_stddev"),
        )
        .selectExpr(
            "course_id",
            "graded",
            "quartiles[0] AS p25",
            "quartiles[1] AS p50",
            "quartiles[2] AS p75",
            "grade_stddev",
        )
    )


def approx_grade_quantiles(
    spark: SparkSession, source: Source, percents: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate grade quantiles per term. Each is an observed grade with rank error up to 0.01%."""
    quantiles = percentile_approx(
        "final_grade", [pct / 100 for pct in percents], 10_000
    )
    return (
        _get_graded_completions(open_registry(spark, source), "terms")
        .groupBy("term_id")
        .agg(count("*").alias("graded"), quantiles.alias("grades"))
        .select(
            "*", inline(arrays_zip(lit(list(percents)), "grades")).alias("pct", "grade")
        )
        .select("term_id", "pct", "graded", "grade")
    )


def instructor_grading_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each instructor's mean grade in a course with that of its other instructors.

    Peer metrics subtract the instructor's totals from the course totals, which avoids a pairwise
    self-join. The peer average and gap are null for a course's only instructor.
    """
    instructor_totals = materialize(
        _get_graded_completions(open_registry(spark, source), "courses", "instructors")
        .groupBy("instructor_id", "course_id")
        .agg(
            count("*").alias("graded"),
            F.sum(to_hundredths("final_grade")).alias("points"),
        )
    )
    course_totals = instructor_totals.groupBy("course_id").agg(
        F.sum("graded").alias("all_graded"), F.sum("points").alias("all_points")
    )
    peer_graded = col("all_graded") - col("graded")
    return (
        join_aggregates(instructor_totals, course_totals, "course_id")
        .select(
            "instructor_id",
            "course_id",
            "graded",
            rounded_mean(col("points"), col("graded")).alias("own_avg"),
            peer_graded.alias("peer_graded"),
            rounded_mean(col("all_points") - col("points"), peer_graded).alias(
                "peer_avg"
            ),
        )
        .withColumn("gap", col("own_avg") - col("peer_avg"))
    )


def retake_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Count the students per course who fail their first attempt, retake and eventually pass.

    ``mean_gain`` is the mean grade change from first to second attempt among those who retake.
    """
    db = open_registry(spark, source)
    key_cols = ["course_id", "student_id"]
    order_cols = [*TERM_ORDER, "enrollment_id"]
    graded = get_student_enrollments(
        db, db.existing(get_offerings_with_term(db), "courses"), is_graded()
    )
    attempts = materialize(
        graded.select(*key_cols, *order_cols, "final_grade", is_pass().alias("passed"))
    )
    # Attempt order matters only for the minority of students who failed the course at least once.
    candidates = materialize(
        filter_matching_keys(attempts, attempts.filter(~col("passed")), key_cols)
    )
    grade = to_hundredths("final_grade")
    failed_first = (
        candidates.withColumn(
            "nth", row_number().over(Window.partitionBy(key_cols).orderBy(order_cols))
        )
        .filter(col("nth") <= 2)
        .groupBy(key_cols)
        .agg(
            min_by("passed", "nth").alias("passed_first"),
            when(count("*") > 1, max_by(grade, "nth") - min_by(grade, "nth")).alias(
                "gain"
            ),
        )
        .filter(~col("passed_first"))
        .join(
            candidates.groupBy(key_cols).agg(F.max("passed").alias("passed_ever")),
            key_cols,
        )
    )
    retake_stats = failed_first.groupBy("course_id").agg(
        count("*").alias("failed_first"),
        count("gain").alias("retook"),
        count_if("passed_ever").alias("recovered"),
        rounded_mean(F.sum("gain"), count("gain"), digits=7).alias("mean_gain"),
    )
    return (
        attempts.groupBy("course_id")
        .agg(count_distinct("student_id").alias("attempted"))
        .join(retake_stats, "course_id", "left")
        .fillna(0, ["failed_first", "retook", "recovered"])
    )


def grade_audit_sample(
    spark: SparkSession, source: Source, one_in: int = 20, seed: int = 0
) -> DataFrame:
    """Sample one in `one_in` graded enrollments per course, rounded up, for a grading audit.

    Rows are ordered by a hash of the seed and enrollment ID, so sampling is uniform within each
    course and deterministic for a given seed, regardless of partitioning or row order.
    """
    graded = _get_graded_completions(open_registry(spark, source), "courses")
    sort_key = xxhash64(lit(seed), "enrollment_id")
    ranked = number_within(
        graded.select("course_id", "enrollment_id", "final_grade"),
        ["course_id"],
        [sort_key],
        "draw",
    )
    course_counts = graded.groupBy("course_id").agg(count("*").alias("population"))
    return (
        join_aggregates(ranked, course_counts, "course_id")
        .filter((col("draw") - 1) * one_in < col("population"))
        .select("course_id", "draw", "population", "enrollment_id", "final_grade")
    )


def _get_graded_completions(db: Registry, *parent_tables: str) -> DataFrame:
    """Return graded completions for offerings with valid foreign keys to `parent_tables`."""
    return get_enrollments(db, db.existing(db.offerings, *parent_tables), is_graded())
