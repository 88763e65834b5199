"""Validate the change feed against the stored tables before applying it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
)

from rollbook.functions.statuses import is_completed
from rollbook.model.tables import ENROLLMENT_KEY
from rollbook.operators.merge import filter_matching_keys
from rollbook.plans.feed import with_reasons
from rollbook.sources.registry import Source, open_registry
from rollbook.sources.releases import latest_release
from rollbook.sources.scratch import materialize


def quarantine_changes(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the feed and split it into ``clean_changes`` and ``quarantined_changes``.

    Returns the quarantined changes with their failed validation checks and delivery counts.
    """
    db = open_registry(spark, source)
    columns = db.changes.columns
    deduplicated = db.changes.groupBy(columns).agg(count("*").alias("deliveries"))
    validation_results = materialize(
        with_reasons(db, deduplicated).select(*columns, "reasons", "deliveries")
    )
    release = latest_release(spark, output_dir).publish(
        {
            "clean_changes": validation_results.filter(isnull("reasons")).select(
                columns
            ),
            "quarantined_changes": validation_results.filter(isnotnull("reasons")),
        }
    )
    return release["quarantined_changes"].select("change_id", "reasons", "deliveries")


def check_grade_batches(spark: SparkSession, source: Source) -> DataFrame:
    """Validate grade batches in a dry run and count the updates and inserts each would apply.

    A batch contains the completions received for one offering on one day. It is rejected if it has
    multiple postings for a student or references an unknown student or offering.
    """
    db = open_registry(spark, source)
    completions = db.changes.filter(is_completed() & isnotnull("offering_id"))
    existing_keys = filter_matching_keys(
        db.enrollments.select(ENROLLMENT_KEY), completions, ENROLLMENT_KEY
    ).distinct()
    student_postings = (
        completions.groupBy(
            *ENROLLMENT_KEY, col("received_at").cast("date").alias("received_on")
        )
        .agg(count_distinct("change_id").alias("postings"))
        .join(_with_flag(existing_keys, "is_stored"), ENROLLMENT_KEY, "left")
        .join(_with_flag(db.ids("students"), "is_known"), "student_id", "left")
    )
    has_student_id = isnotnull("student_id")
    batches = student_postings.groupBy("offering_id", "received_on").agg(
        F.sum("postings").alias("postings"),
        count_if(has_student_id & (col("postings") > 1)).alias("repeated_students"),
        count_if(has_student_id & isnull("is_known")).alias("unknown_students"),
        count("is_stored").alias("stored"),
    )
    offerings = _with_flag(db.ids("course_offerings"), "is_offered")
    return batches.join(offerings, "offering_id", "left").selectExpr(
        "* EXCEPT (stored, is_offered)",
        "is_offered IS NOT NULL AND repeated_students = 0 AND unknown_students = 0 AS accepted",
        "IF(accepted, stored, 0) AS updates",
        "IF(accepted, postings - stored, 0) AS inserts",
    )


def _with_flag(df: DataFrame, flag_col: str) -> DataFrame:
    return df.withColumn(flag_col, lit(True))
