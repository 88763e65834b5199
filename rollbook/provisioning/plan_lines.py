"""Validate term plan lines and commit each one atomically."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)

from rollbook.model.policy import ADDED_OFFERING_CAPACITY
from rollbook.model.tables import ENROLLMENT_KEY
from rollbook.operators.frames import union_all
from rollbook.operators.intervals import count_in_ranges, range_join
from rollbook.operators.merge import assign_ids, get_rows_to_insert
from rollbook.plans.dumps import meets_row_rules
from rollbook.plans.editing import Edit
from rollbook.provisioning.prerequisites import EDGE_KEY
from rollbook.session import run_concurrently
from rollbook.sources.registry import Registry, Source
from rollbook.sources.scratch import materialize

_COHORT_COLUMNS = ("first_student_id", "last_student_id")
_COUNT_COLUMNS = ["edges_added", "enrollments_added"]


def commit_plan_lines(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    default_capacity: int = ADDED_OFFERING_CAPACITY,
) -> DataFrame:
    """Write each plan line's offering, prerequisites and cohort only if all of them are valid.

    Rejected lines go to ``refused_plan_lines``. The reasons are an unknown ``term`` or ``course``,
    a ``capacity`` below 1, an unresolved or self-referencing ``prerequisite``, or a cohort with an
    invalid ``status``. Valid lines are logged in ``committed_plan_lines``, so a rerun in the same
    directory skips them. Returns each line with its rejection reasons, or its new offering id and
    inserted row counts.
    """
    edit = Edit(spark, source, output_dir)
    db = edit.db
    plan_lines = edit.unlogged(
        db.term_plans.distinct(), "plan_id", "committed_plan_lines"
    )
    plan_lines = materialize(
        _resolve_plan_lines(db, plan_lines.fillna({"capacity": default_capacity}))
    )
    prereq_lookup = db.courses.selectExpr(
        "course_code AS code", "course_id AS prereq_course_id"
    )
    edges = plan_lines.select(
        "plan_id", "course_id", explode("prereq_codes").alias("code")
    )
    edges = edges.join(prereq_lookup, "code", "left").drop("code")
    validated = materialize(_with_rejection_reasons(plan_lines, edges))

    new_offerings = assign_ids(
        validated.filter(isnull("reasons")), db.offerings, "offering_id", ["plan_id"]
    )
    edges = edges.join(new_offerings, "plan_id", "left_semi")
    cohorts = new_offerings.select(
        "offering_id", *_COHORT_COLUMNS, "status", "final_grade"
    )
    members = range_join(cohorts, *_COHORT_COLUMNS, db.ids("students"), "student_id")
    new_edges, enrollments = run_concurrently(
        spark,
        [
            partial(
                materialize,
                get_rows_to_insert(db.prerequisites, edges, EDGE_KEY, ["plan_id"]),
            ),
            partial(
                assign_ids,
                members.drop(*_COHORT_COLUMNS),
                db.enrollments,
                "enrollment_id",
                ENROLLMENT_KEY,
            ),
        ],
    )
    committed = new_offerings.join(
        new_edges.groupBy("plan_id").count(), "plan_id", "left"
    ).selectExpr(
        "plan_id",
        "offering_id",
        "coalesce(count, 0) AS edges_added",
        "cohort AS enrollments_added",
    )
    release = edit.publish(
        append={
            "course_offerings": new_offerings.withColumn("instructor_id", lit(None)),
            "course_prerequisites": new_edges,
            "enrollments": enrollments,
        },
        logs={"committed_plan_lines": committed},
        reports={"refused_plan_lines": validated.dropna(subset="reasons")},
    )
    results = union_all(
        release[f"{outcome}_plan_lines"] for outcome in ("committed", "refused")
    )
    return results.select("plan_id", "reasons", "offering_id", *_COUNT_COLUMNS).fillna(
        0, _COUNT_COLUMNS
    )


def _resolve_plan_lines(db: Registry, plan_lines: DataFrame) -> DataFrame:
    """Add each line's ``cohort`` size, and its ``term_id`` and ``course_id`` (null if unknown)."""
    terms = db.terms.selectExpr("name AS term_name", "term_id")
    return (
        count_in_ranges(
            plan_lines, *_COHORT_COLUMNS, db.ids("students"), "student_id", "cohort"
        )
        .join(terms, "term_name", "left")
        .join(db.courses.select("course_code", "course_id"), "course_code", "left")
    )


def _with_rejection_reasons(plan_lines: DataFrame, edges: DataFrame) -> DataFrame:
    invalid_edges = edges.filter("(course_id <> prereq_course_id) IS NOT TRUE")
    invalid_edges = invalid_edges.selectExpr(
        "plan_id", "true AS has_bad_edge"
    ).distinct()
    violations = {
        "term": isnotnull("term_name") & isnull("term_id"),
        "course": isnotnull("course_code") & isnull("course_id"),
        "capacity": ~meets_row_rules("course_offerings"),
        "prerequisite": col("has_bad_edge"),
        "status": (col("cohort") > 0) & ~meets_row_rules("enrollments"),
    }
    reasons = concat_ws(
        ",", *(when(condition, name) for name, condition in violations.items())
    )
    flagged_lines = plan_lines.join(invalid_edges, "plan_id", "left")
    return flagged_lines.withColumn("reasons", nullif(reasons, lit(""))).drop(
        "has_bad_edge"
    )
