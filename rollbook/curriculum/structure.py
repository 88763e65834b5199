"""Prerequisite graph analysis: transitive closure, cycles, levels, components and bottlenecks.

Only edges between existing courses are included. All functions support cycles and self-loops.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rollbook.functions.numbers import or_zero
from rollbook.operators import graph
from rollbook.operators.skew import join_aggregates
from rollbook.plans.coursework import with_demand
from rollbook.sources.registry import Registry, Source, open_registry
from rollbook.sources.scratch import materialize


def prerequisite_edges(db: Registry) -> DataFrame:
    """Return the edges from each course (``src``) to its direct prerequisites (``dst``)."""
    edges = db.prerequisites.selectExpr("course_id AS src", "prereq_course_id AS dst")
    for endpoint in ("src", "dst"):
        edges = edges.join(db.ids("courses").toDF(endpoint), endpoint, "left_semi")
    return materialize(edges.select("src", "dst"))


def prerequisite_closure(spark: SparkSession, source: Source) -> DataFrame:
    """List each course's direct and transitive prerequisites with the shortest path length."""
    paths = graph.shortest_paths(prerequisite_edges(open_registry(spark, source)))
    return paths.selectExpr("src AS course_id", "dst AS prereq_course_id", "hops")


def prerequisite_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Find groups of courses with circular prerequisites, which can never be satisfied.

    ``group_id`` is the group's lowest course id. Courses that only depend on a cycle are excluded.
    """
    members = graph.cycle_groups(prerequisite_edges(open_registry(spark, source)))
    groups = members.groupBy("label").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return join_aggregates(members, groups, "label").selectExpr(
        "node AS course_id", "group_id", "group_size"
    )


def course_levels(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the minimum number of terms needed to complete each course's prerequisites.

    A course that is part of a cycle or depends on one is ``blocked`` and has a null depth.
    """
    db = open_registry(spark, source)
    levels = graph.longest_paths(prerequisite_edges(db)).selectExpr(
        "node AS course_id", "depth", "depth IS NULL AS blocked"
    )
    entry_level = db.ids("courses").join(levels, "course_id", "left_anti")
    return levels.unionByName(
        entry_level.selectExpr("*", "0 AS depth", "false AS blocked")
    )


def curriculum_components(spark: SparkSession, source: Source) -> DataFrame:
    """Group courses into the connected components of the prerequisite graph.

    ``component_id`` is the component's lowest course id. An isolated course is its own component.
    """
    db = open_registry(spark, source)
    courses = db.courses.selectExpr("course_id AS node", "credits")
    members = materialize(graph.connected_components(courses, prerequisite_edges(db)))
    components = members.groupBy("label").agg(
        F.min("node").alias("component_id"),
        count("*").alias("component_size"),
        F.sum("credits").alias("component_credits"),
    )
    return join_aggregates(members, components, "label").selectExpr(
        "node AS course_id", "component_id", "component_size", "component_credits"
    )


def gateway_courses(
    spark: SparkSession, source: Source, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Score courses by how much enrollment depends on them through prerequisite chains.

    Each course's ``demand`` (its enrollment count across all terms) propagates to its prerequisites
    as in PageRank. A score far above the demand indicates that many other courses depend on it.
    """
    db = open_registry(spark, source)
    demand = (
        with_demand(db, db.offerings)
        .groupBy("course_id")
        .agg(F.sum("demand").alias("demand"))
    )
    weights = materialize(
        db.ids("courses")
        .join(demand, "course_id", "left")
        .select(col("course_id").alias("node"), or_zero("demand").alias("weight"))
    )
    scores = graph.propagate_scores(
        weights, prerequisite_edges(db), damping, iterations
    )
    return scores.selectExpr("node AS course_id", "weight AS demand", "score")
