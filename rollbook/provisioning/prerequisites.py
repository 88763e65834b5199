"""Resolve the course codes in term plans to prerequisite edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, explode, lit, when

from rollbook.plans.editing import Edit
from rollbook.sources.registry import Registry, Source
from rollbook.sources.scratch import materialize

EDGE_KEY = ["course_id", "prereq_course_id"]


def resolve_prerequisites(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Insert the prerequisites listed in the term plans and return the outcome for each edge.

    An edge is ``added``, already ``present``, or ``refused`` because a course can't require itself.
    """
    edit = Edit(spark, source, output_dir)
    db = edit.db
    existing_edges = db.prerequisites.withColumn("is_stored", lit(True))
    outcome = (
        when(col("course_id") == col("prereq_course_id"), "refused")
        .when(col("is_stored"), "present")
        .otherwise("added")
    )
    resolved = materialize(
        build_planned_edges(db)
        .join(existing_edges, EDGE_KEY, "left")
        .select(*EDGE_KEY, "plan_lines", outcome.alias("outcome"))
    )
    edit.publish(
        append={"course_prerequisites": resolved.filter(col("outcome") == "added")}
    )
    return resolved


def build_planned_edges(db: Registry) -> DataFrame:
    """Return each edge whose codes both match courses exactly, with its ``plan_lines`` count."""
    prereq_lookup = db.courses.selectExpr(
        "course_code AS prereq_code", "course_id AS prereq_course_id"
    )
    return (
        db.term_plans.withColumn("prereq_code", explode("prereq_codes"))
        .groupBy("course_code", "prereq_code")
        .agg(count_distinct("plan_id").alias("plan_lines"))
        .join(db.courses, "course_code")
        .join(prereq_lookup, "prereq_code")
        .select(*EDGE_KEY, "plan_lines")
    )
