"""Student progress: transcripts, grade averages, class ranks and retention."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    lit,
    sort_array,
    struct,
    when,
    year,
)

from rollbook.functions.labels import letter_grade
from rollbook.functions.numbers import to_hundredths, or_zero, rounded_mean, sum_or_zero
from rollbook.functions.statuses import is_active, is_completed, is_graded, is_pass
from rollbook.operators.skew import join_aggregates
from rollbook.plans.coursework import get_enrollments
from rollbook.plans.terms import (
    TERM_ORDER,
    build_terms_array,
    get_offerings_with_term_and_course,
    get_offerings_with_term,
)
from rollbook.sources.registry import Source, open_registry
from rollbook.sources.releases import publish_table


def student_transcripts(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish and return one row per student with their ordered course history and credits earned.

    Only graded completions have a letter grade. A course's credits count once, even if it is
    passed multiple times. Students with no enrollments have an empty ``entries`` array.
    """
    db = open_registry(spark, source)
    letter = letter_grade(when(is_completed(), col("final_grade"))).alias("letter")
    entry = struct("term", "course_code", "credits", "status", "final_grade", letter)
    sortable_entry = struct(
        *TERM_ORDER, "course_code", "enrollment_id", entry.alias("entry")
    )
    passed_courses = collect_set(when(is_pass(), struct("course_id", "credits")))
    credits_earned = aggregate(
        passed_courses["credits"], lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    # Join to students first so rows with a placeholder ID are never collected into an array.
    enrollments = db.existing(
        db.enrollments.join(get_offerings_with_term_and_course(db), "offering_id"),
        "students",
    )
    student_records = enrollments.groupBy("student_id").agg(
        sort_array(collect_list(sortable_entry))["entry"].alias("entries"),
        credits_earned.alias("earned"),
    )
    transcripts = (
        db.ids("students")
        .join(student_records, "student_id", "left")
        .select(
            "student_id",
            coalesce("entries", array()).alias("entries"),
            or_zero("earned").alias("credits_earned"),
        )
    )
    return publish_table(spark, output_dir, "transcripts", transcripts)


def student_term_standing(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each student's per-term and cumulative credit-weighted average and passed credits."""
    db = open_registry(spark, source)
    offerings = get_offerings_with_term_and_course(db).filter(col("credits") > 0)
    term_totals = (
        get_enrollments(db, offerings, is_graded())
        .groupBy("student_id", *TERM_ORDER)
        .agg(
            F.sum("credits").alias("credits_graded"),
            sum_or_zero(when(is_pass(), col("credits"))).alias("credits_passed"),
            _weighted_grade_sum().alias("points"),
        )
    )

    def cumulative_sum(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy("student_id").orderBy(TERM_ORDER))

    return db.existing(term_totals, "students").select(
        "student_id",
        "term_id",
        "credits_graded",
        "credits_passed",
        (col("points") / (100 * col("credits_graded"))).alias("term_avg"),
        cumulative_sum("credits_passed").alias("cumulative_credits"),
        (cumulative_sum("points") / (100 * cumulative_sum("credits_graded"))).alias(
            "cumulative_avg"
        ),
    )


def class_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank students within their intake year by credit-weighted average. Ties share a rank.

    To avoid sorting a whole intake year, ranks are derived from a histogram of averages rounded to
    two decimal places. The number of buckets is bounded regardless of class size.
    """
    db = open_registry(spark, source)
    offerings = db.offerings.join(db.courses.filter(col("credits") > 0), "course_id")
    intakes = db.students.select(
        "student_id", year("created_at").alias("intake_year")
    ).dropna()
    averages = (
        get_enrollments(db, offerings, is_graded())
        .groupBy("student_id")
        .agg(rounded_mean(_weighted_grade_sum(), F.sum("credits")).alias("avg_grade"))
        .join(intakes, "student_id")
    )
    bucket_key = ["intake_year", "avg_grade"]
    year_window = Window.partitionBy("intake_year")
    cumulative_count = F.sum("count").over(year_window.orderBy(desc("avg_grade")))
    ranks = (
        averages.groupBy(bucket_key)
        .count()
        .withColumn("class_rank", cumulative_count - col("count") + 1)
        .withColumn("class_size", F.sum("count").over(year_window))
    )
    ranked = join_aggregates(averages, ranks, bucket_key)
    return ranked.select("student_id", *bucket_key, "class_rank", "class_size")


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute retention per term for cohorts defined by their first active term.

    ``paused`` counts students who are inactive in a term but return later. Students with the same
    set of active terms are pre-aggregated before the terms are exploded.
    """
    db = open_registry(spark, source)
    student_terms = (
        get_enrollments(db, get_offerings_with_term(db), is_active())
        .groupBy("student_id")
        .agg(sort_array(collect_set(struct(*TERM_ORDER))).alias("active_terms"))
    )
    first_term = array_min("active_terms")
    last_term = array_max("active_terms")
    is_active_term = array_contains("active_terms", col("term"))
    return (
        db.existing(student_terms, "students")
        .groupBy("active_terms")
        .count()
        .withColumn("term", explode(build_terms_array(db, *TERM_ORDER)))
        .filter(col("term") >= first_term)
        .groupBy(
            first_term["term_id"].alias("cohort_term_id"),
            col("term.term_id").alias("term_id"),
        )
        .agg(
            F.sum("count").alias("cohort_size"),
            sum_or_zero(when(is_active_term, col("count"))).alias("active"),
            sum_or_zero(
                when(~is_active_term & (col("term") < last_term), col("count"))
            ).alias("paused"),
        )
        .withColumn("retention", col("active") / col("cohort_size"))
    )


def _weighted_grade_sum() -> Column:
    """Return the credit-weighted sum of grades, in hundredths."""
    return F.sum(to_hundredths("final_grade") * col("credits"))
