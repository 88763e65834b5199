"""Provision complete terms from term plans, end to end."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, max_by, min_by, when

from rollbook.functions.numbers import from_hundredths, to_hundredths, or_zero
from rollbook.functions.statuses import is_active, is_completed, is_enrolled
from rollbook.model.policy import COMPLETED, ENROLLED, PROVISIONED_CAPACITY
from rollbook.model.tables import ENROLLMENT_KEY, STORED_TABLES
from rollbook.operators.constraints import enforce_rules
from rollbook.operators.frames import conform_to_schema
from rollbook.operators.numbering import number_rows, renumber_within_groups
from rollbook.provisioning.cohorts import expand_cohorts
from rollbook.provisioning.offerings import (
    deal_to_instructors,
    build_planned_sections,
    standard_week,
)
from rollbook.provisioning.prerequisites import build_planned_edges
from rollbook.session import run_concurrently
from rollbook.sources.registry import Registry, Source, open_registry
from rollbook.sources.releases import Release, latest_release


def provision_terms(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    default_capacity: int = PROVISIONED_CAPACITY,
) -> DataFrame:
    """Build terms from scratch: prerequisites, offerings, instructors, sessions, cohorts, grades.

    Generated ids start at 1. The four output tables are staged, validated against the declared
    constraints and then published atomically. Returns each offering with its schedule, enrollment
    counts and grade total.

    Raises:
        IntegrityError: If the staged tables violate a constraint. Nothing is published.
    """
    db = open_registry(spark, source)
    terms = db.terms.selectExpr("term_id", "name AS term")
    plan_lines = db.term_plans.join(db.courses, "course_code").join(
        terms, expr("term_name = term")
    )
    sections = build_planned_sections(plan_lines, default_capacity)
    new_offerings = number_rows(sections, ["term_id", "course_code"], "offering_id")
    ranked = renumber_within_groups(
        new_offerings.withColumn("position", col("offering_id")),
        ["term_id"],
        "position",
    )
    offerings, sessions, enrollments = run_concurrently(
        spark,
        [
            partial(deal_to_instructors, db, ranked),
            partial(standard_week, new_offerings, "offering_id"),
            partial(_build_enrollments, db, new_offerings.join(terms, "term_id")),
        ],
    )
    outputs = {
        "course_prerequisites": build_planned_edges(db).filter(
            "course_id <> prereq_course_id"
        ),
        "course_offerings": offerings,
        "schedule_sessions": sessions,
        "enrollments": enrollments,
    }
    draft = latest_release(spark, output_dir).draft(
        {
            name: conform_to_schema(df, STORED_TABLES[name])
            for name, df in outputs.items()
        }
    )
    tables = {
        name: draft[name] if name in outputs else db[name] for name in STORED_TABLES
    }
    enforce_rules(tables, on=outputs)
    return _build_summary(draft.commit(), db.courses)


def _build_enrollments(db: Registry, offerings: DataFrame) -> DataFrame:
    """Build one enrollment per key, taking status and grade from its latest completion, if any.

    The target table starts empty, so deduplication and upsert reduce to a single aggregation.
    """
    completion_plan_id = when(is_completed(), col("plan_id"))
    enrollments = (
        expand_cohorts(db, db.term_plans.filter(is_active()), offerings)
        .groupBy(ENROLLMENT_KEY)
        .agg(
            when(bool_or(is_completed()), COMPLETED)
            .otherwise(ENROLLED)
            .alias("status"),
            max_by("final_grade", completion_plan_id).alias("final_grade"),
        )
    )
    return number_rows(enrollments, ENROLLMENT_KEY, "enrollment_id")


def _build_summary(release: Release, courses: DataFrame) -> DataFrame:
    schedules = (
        release["schedule_sessions"]
        .groupBy("offering_id")
        .agg(
            min_by("day_of_week", "session_id").alias("day_1"),
            max_by("day_of_week", "session_id").alias("day_2"),
            F.min("start_time").alias("start_time"),
        )
    )
    enrollment_stats = (
        release["enrollments"]
        .groupBy("offering_id")
        .agg(
            count_if(is_enrolled()).alias("enrolled"),
            count_if(is_completed()).alias("completed"),
            F.sum(to_hundredths("final_grade")).alias("grade_sum"),
        )
    )
    return (
        release["course_offerings"]
        .join(courses, "course_id")
        .select("offering_id", "term_id", "course_code", "instructor_id", "capacity")
        .join(schedules, "offering_id")
        .join(enrollment_stats, "offering_id", "left")
        .fillna(0, ["enrolled", "completed"])
        .withColumn("grade_sum", from_hundredths(or_zero("grade_sum"), 20))
    )
