"""Deduplication of student records."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    isnotnull,
    max_by,
    struct,
    translate,
    trim,
    when,
)

from rollbook.model.policy import COMPLETED
from rollbook.model.tables import ENROLLMENT_KEY
from rollbook.operators.skew import join_aggregates
from rollbook.plans.editing import Edit
from rollbook.sources.registry import Source
from rollbook.sources.scratch import materialize


def merge_duplicate_students(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate students by email, ignoring surrounding spaces and ASCII case.

    The lowest student id is kept. Enrollments are reassigned to it and deduplicated per offering
    and student, preferring completed status, then the highest grade, then the lowest id. Both
    tables are published with ``merged_students`` (duplicate to surviving id) and
    ``enrollment_moves``. Returns the latter, which lists each ``moved`` or ``removed`` enrollment.
    """
    edit = Edit(spark, source, output_dir)
    db = edit.db
    id_mapping = materialize(_build_survivor_mapping(db.students))
    remapped = db.enrollments.join(id_mapping, "student_id", "left").withColumns(
        {
            "old_student_id": col("student_id"),
            "student_id": coalesce("survivor_id", "student_id"),
        }
    )
    priority = struct(
        col("status").eqNullSafe(COMPLETED), "final_grade", bitwise_not("enrollment_id")
    )
    duplicate_groups = (
        remapped.groupBy(ENROLLMENT_KEY)
        .agg(
            max_by("enrollment_id", priority).alias("best_id"),
            count("*").alias("contenders"),
        )
        .filter(col("contenders") > 1)
    )
    action = when(col("best_id") != col("enrollment_id"), "removed").when(
        isnotnull("survivor_id"), "moved"
    )
    moves = join_aggregates(remapped, duplicate_groups, ENROLLMENT_KEY, "left").select(
        "enrollment_id",
        "old_student_id",
        "student_id",
        action.alias("action"),
        coalesce("best_id", "enrollment_id").alias("kept_enrollment_id"),
    )
    moves = materialize(moves.dropna(subset="action"))
    removed = moves.filter(col("action") == "removed")
    release = edit.publish(
        {
            "students": db.students.join(id_mapping, "student_id", "left_anti"),
            "enrollments": remapped.join(removed, "enrollment_id", "left_anti"),
        },
        reports={"enrollment_moves": moves, "merged_students": id_mapping},
    )
    return release["enrollment_moves"]


def _build_survivor_mapping(students: DataFrame) -> DataFrame:
    """Map each duplicate ``student_id`` to ``survivor_id``, the lowest id per normalized email."""
    normalized_email = translate(trim("email"), ascii_uppercase, ascii_lowercase)
    student_emails = students.select("student_id", normalized_email.alias("person"))
    duplicate_groups = (
        student_emails.groupBy("person")
        .agg(F.min("student_id").alias("survivor_id"), count("*").alias("entries"))
        .filter(col("entries") > 1)
    )
    return (
        join_aggregates(student_emails, duplicate_groups, "person")
        .filter("student_id <> survivor_id")
        .select("student_id", "survivor_id")
    )
