"""Prerequisite compliance, course eligibility and the effect of prerequisites on pass rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, min_by, struct, when

from rollbook.curriculum.structure import prerequisite_edges
from rollbook.functions.numbers import or_zero
from rollbook.functions.statuses import is_active, is_enrolled, is_graded, is_pass
from rollbook.operators.graph import reachable_avoiding
from rollbook.operators.merge import filter_matching_keys
from rollbook.operators.skew import join_aggregates
from rollbook.plans.coursework import (
    get_enrollments,
    get_passed_courses,
    get_passed_prerequisites,
    get_student_enrollments,
)
from rollbook.plans.terms import get_offerings_with_term, get_term_offerings
from rollbook.sources.registry import Source, open_registry
from rollbook.sources.scratch import materialize

_EDGE_KEY = ["course_id", "prereq_course_id"]
_STUDENT_COURSE_KEY = ["student_id", "course_id"]
_STUDENT_PREREQ_KEY = ["student_id", "prereq_course_id"]


def prerequisites_at_term_start(spark: SparkSession, source: Source) -> DataFrame:
    """Audit all terms for enrollments whose direct prerequisites weren't passed before the term.

    This is stricter than the term report, which accepts a pass at any time. The ``finding`` is
    ``passed_late``, ``failed`` or ``not_completed``.
    """
    db = open_registry(spark, source)
    offerings = get_offerings_with_term(db)
    attempts = (
        get_enrollments(db, offerings.withColumnRenamed(*_EDGE_KEY), is_graded())
        .groupBy(_STUDENT_PREREQ_KEY)
        .agg(F.min(when(is_pass(), col("end_date"))).alias("passed_on"))
        .withColumn("finding", expr("IF(passed_on IS NULL, 'failed', 'passed_late')"))
    )
    required_prereqs = get_student_enrollments(
        db, offerings.join(db.prerequisites, "course_id"), is_active()
    )
    return (
        join_aggregates(required_prereqs, attempts, _STUDENT_PREREQ_KEY, "left")
        .filter("passed_on IS NULL OR passed_on >= start_date")
        .select("enrollment_id", *_STUDENT_PREREQ_KEY, "finding")
        .fillna({"finding": "not_completed"})
    )


def course_eligibility(
    spark: SparkSession, source: Source, term_id: int | None = None
) -> DataFrame:
    """List the term's courses for which each student has passed all prerequisites.

    Excludes courses without prerequisites and those the student has passed or is enrolled in.
    Candidates are limited to students who passed the course's least-passed prerequisite. This
    avoids a join explosion on introductory courses that are widely passed and widely required.
    """
    db = open_registry(spark, source)
    offerings = get_term_offerings(db, term_id)
    passed = materialize(db.existing(get_passed_courses(db), "students"))
    passed_prereqs = passed.withColumnRenamed(*_EDGE_KEY)
    edges = filter_matching_keys(
        db.existing(db.prerequisites, "courses"), offerings, ["course_id"]
    )

    pass_counts = passed_prereqs.groupBy("prereq_course_id").count()
    pass_count_order = struct(or_zero("count"), "prereq_course_id")
    least_passed_prereqs = (
        join_aggregates(edges, pass_counts, "prereq_course_id", "left")
        .groupBy("course_id")
        .agg(
            min_by("prereq_course_id", pass_count_order).alias("prereq_course_id"),
            count("*").alias("prerequisites"),
        )
    )
    eligible = (
        passed_prereqs.join(least_passed_prereqs, "prereq_course_id")
        .drop("prereq_course_id")
        .join(db.prerequisites, "course_id")
        .join(passed_prereqs, _STUDENT_PREREQ_KEY, "left_semi")
        .groupBy(*_STUDENT_COURSE_KEY, "prerequisites")
        .count()
        .filter("count = prerequisites")
    )
    enrolled = (
        get_enrollments(db, offerings, is_enrolled())
        .select(_STUDENT_COURSE_KEY)
        .distinct()
    )
    return eligible.join(
        passed.unionByName(enrolled), _STUDENT_COURSE_KEY, "left_anti"
    ).drop("count")


def prerequisite_effect(spark: SparkSession, source: Source) -> DataFrame:
    """Compare, for each prerequisite, the pass rates of students who had and hadn't passed it.

    A graded completion is ``prepared`` if the prerequisite was passed in a term that began earlier.
    """
    db = open_registry(spark, source)
    results = materialize(
        get_student_enrollments(db, get_offerings_with_term(db), is_graded())
        .groupBy(*_STUDENT_COURSE_KEY, "start_date")
        .agg(count("*").alias("results"), count_if(is_pass()).alias("passes"))
    )
    first_passes = (
        results.filter(col("passes") > 0)
        .withColumnRenamed(*_EDGE_KEY)
        .groupBy(_STUDENT_PREREQ_KEY)
        .agg(F.min("start_date").alias("first_passed"))
    )
    prepared_totals = (
        results.join(db.prerequisites, "course_id")
        .join(first_passes, _STUDENT_PREREQ_KEY)
        .filter("first_passed < start_date")
        .groupBy(_EDGE_KEY)
        .agg(
            F.sum("results").alias("prepared"), F.sum("passes").alias("prepared_passes")
        )
    )
    course_totals = results.groupBy("course_id").agg(
        F.sum("results").alias("results"), F.sum("passes").alias("passes")
    )
    return (
        join_aggregates(db.prerequisites, course_totals, "course_id", "left")
        .join(prepared_totals, _EDGE_KEY, "left")
        .fillna(0)
        .selectExpr(
            *_EDGE_KEY,
            "prepared",
            "results - prepared AS unprepared",
            "try_divide(prepared_passes, prepared) AS prepared_pass_rate",
            "try_divide(passes - prepared_passes, unprepared) AS unprepared_pass_rate",
        )
    )


def transitive_prerequisite_gaps(
    spark: SparkSession, source: Source, term_id: int | None = None
) -> DataFrame:
    """List the missing direct and transitive prerequisites for each course a student takes.

    Traversal stops at passed courses, so prerequisites reachable only through them are excluded.
    Cost therefore scales with the number of gaps rather than the depth of the graph.
    """
    db = open_registry(spark, source)
    enrollments = get_student_enrollments(
        db, get_term_offerings(db, term_id), is_active()
    )
    start_nodes = enrollments.selectExpr(
        *_STUDENT_COURSE_KEY, "course_id AS node"
    ).distinct()
    passed = materialize(
        get_passed_prerequisites(db).withColumnRenamed("prereq_course_id", "node")
    )
    gaps = reachable_avoiding(start_nodes, prerequisite_edges(db), barriers=passed)
    return gaps.selectExpr(*_STUDENT_COURSE_KEY, "node AS missing_course_id", "hops")
