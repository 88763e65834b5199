"""Enrollment demand by course, subject and term."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lag,
    lit,
    row_number,
    year,
)

from rollbook.functions.labels import subject
from rollbook.functions.numbers import or_zero
from rollbook.functions.statuses import is_active
from rollbook.operators.frames import union_all
from rollbook.operators.skew import repartition_by_row_count
from rollbook.plans.coursework import compute_course_demand, get_enrollments
from rollbook.plans.terms import TERM_ORDER, get_offerings_with_term_and_course
from rollbook.sources.registry import Source, open_registry
from rollbook.sources.releases import publish_table

# A sketch with 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
_SKETCH_BITS = 14


def enrollment_trend(spark: SparkSession, source: Source, span: int = 3) -> DataFrame:
    """Compute each course's enrollment count, net change and moving average per term offered.

    The moving average covers a trailing window of `span` terms, including the current one.
    """
    course_window = Window.partitionBy("course_id").orderBy(TERM_ORDER)
    return compute_course_demand(open_registry(spark, source)).select(
        "course_id",
        "term_id",
        col("demand").alias("total_enrollments"),
        (col("demand") - lag("demand").over(course_window)).alias("net_change"),
        avg("demand").over(course_window.rowsBetween(1 - span, 0)).alias("moving_avg"),
    )


def top_courses_per_term(
    spark: SparkSession, source: Source, top: int = 10
) -> DataFrame:
    """Return each term's `top` courses by distinct student count, breaking ties by course code.

    Spark applies the limit in each task before it shuffles by term.
    """
    db = open_registry(spark, source)
    term_course_key = ["term_id", "course_id"]
    headcounts = (
        get_enrollments(db, db.offerings, is_active())
        .groupBy(term_course_key)
        .agg(count_distinct("student_id").alias("headcount"))
    )
    rank_window = Window.partitionBy("term_id").orderBy(
        desc("headcount"), "course_code"
    )
    return (
        db.offerings.select(term_course_key)
        .distinct()
        .join(headcounts, term_course_key, "left")
        .withColumn("headcount", or_zero("headcount"))
        .join(db.courses, "course_id")
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top)
        .join(db.terms, "term_id")
        .selectExpr("name AS term", "position", "course_code", "headcount")
    )


def seat_utilization_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Compute seat utilization by term and subject, with subtotals and a grand total.

    ``headcount`` counts distinct students at every level, so it is not additive across rows.
    """
    db = open_registry(spark, source)
    offerings = (
        get_offerings_with_term_and_course(db)
        .filter(col("capacity") > 0)
        .select(
            "offering_id", "term", subject("course_code").alias("subject"), "capacity"
        )
    )
    enrollments = get_enrollments(db, offerings.drop("capacity"), is_active())
    levels = ("subject", "term", "all")
    headcounts = array(*(count_if(f"counts_in_{level}") for level in levels))
    return (
        union_all(
            [offerings, _count_subject_enrollments(enrollments, db.enrollments.count())]
        )
        .rollup("term", "subject")
        .agg(
            _rollup_level(*levels).alias("level"),
            count("capacity").alias("offerings"),
            F.sum("capacity").alias("seats"),
            coalesce(F.sum("count"), lit(0)).alias("taken"),
            headcounts[bit_count(grouping_id())].alias("headcount"),
        )
        .fillna("*", ["term", "subject"])
        .select("level", "term", "subject", "offerings", "seats", "taken", "headcount")
        .withColumn("utilization", col("taken") / col("seats"))
    )


def _count_subject_enrollments(enrollments: DataFrame, size: int) -> DataFrame:
    """Count enrollments per student, term and subject, with a headcount flag per rollup level.

    Each student is flagged once per term and subject, once per term and once overall, so distinct
    counts reduce to sums of the flags.
    """
    # Null student IDs are excluded from headcounts. Partition them by enrollment ID to avoid skew.
    student_id = col("student_id")
    key_cols = {
        "holder": coalesce(student_id, "enrollment_id"),
        "known": student_id.isNotNull(),
    }

    def is_first_occurrence(*partition_cols: str) -> Column:
        window = Window.partitionBy(*key_cols, *partition_cols).orderBy(
            "term", "subject"
        )
        return col("known") & (row_number().over(window) == 1)

    return (
        repartition_by_row_count(enrollments.withColumns(key_cols), ["holder"], size)
        .groupBy(*key_cols, "term", "subject")
        .count()
        .select(
            "term",
            "subject",
            "count",
            col("known").alias("counts_in_subject"),
            is_first_occurrence("term").alias("counts_in_term"),
            is_first_occurrence().alias("counts_in_all"),
        )
    )


def approx_distinct_students(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct student counts per term, per year and overall.

    One HyperLogLog sketch per term is published as ``student_sketches``. Yearly and overall counts
    union these sketches. Any other term range can be queried later without rescanning enrollments.
    """
    db = open_registry(spark, source)
    term_sketches = (
        get_enrollments(db, db.offerings, is_active() & isnotnull("student_id"))
        .groupBy("term_id")
        .agg(
            count("*").alias("enrollment_rows"),
            hll_sketch_agg("student_id", _SKETCH_BITS).alias("students"),
        )
        .join(db.terms, "term_id")
    )
    return (
        publish_table(spark, output_dir, "student_sketches", term_sketches)
        .withColumn("year", year("start_date").cast("string"))
        .rollup("year", "name")
        .agg(
            _rollup_level("term", "year", "all").alias("level"),
            F.sum("enrollment_rows").alias("enrollment_rows"),
            hll_sketch_estimate(hll_union_agg("students")).alias("approx_students"),
        )
        .selectExpr(
            "level",
            "coalesce(name, year, '*') AS period",
            "enrollment_rows",
            "approx_students",
        )
    )


def _rollup_level(*level_names: str) -> Column:
    """Return a rollup row's level name from `level_names`, ordered finest to coarsest."""
    return lit(list(level_names))[bit_count(grouping_id())]
