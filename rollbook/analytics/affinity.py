"""Course affinity: term-to-term transitions, frequent itemsets and student overlap."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lead

from rollbook.functions.statuses import is_active
from rollbook.operators.itemsets import find_frequent_itemsets, find_similar_pairs
from rollbook.operators.skew import (
    join_aggregates,
    repartition_by_row_count,
    tiled_join,
)
from rollbook.plans.coursework import get_course_choices, get_student_enrollments
from rollbook.plans.terms import TERM_ORDER, get_offerings_with_term
from rollbook.sources.registry import Source, open_registry
from rollbook.sources.scratch import materialize


def course_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Count the students who move from each course to each course in their next active term.

    ``share`` is the flow's fraction of the source course's total outflow.
    """
    db = open_registry(spark, source)
    flows = _count_course_transitions(
        get_course_choices(db, get_offerings_with_term(db))
    )
    outflows = flows.groupBy("from_course_id").agg(F.sum("movers").alias("outflow"))
    return join_aggregates(flows, outflows, "from_course_id").select(
        *flows.columns, (col("movers") / col("outflow")).alias("share")
    )


def _count_course_transitions(choices: DataFrame) -> DataFrame:
    """Count distinct students (``movers``) per ``from_course_id``, ``to_course_id`` transition.

    A transition links a student's consecutive active terms, skipping terms with no courses.
    """
    student_window = Window.partitionBy("student_id").orderBy(TERM_ORDER)
    row_count = choices.count()
    term_pairs = (
        repartition_by_row_count(
            choices.select("student_id", *TERM_ORDER), ["student_id"], row_count
        )
        .distinct()
        .select(
            "student_id",
            "term_id",
            lead("term_id").over(student_window).alias("next_term"),
        )
        .dropna()
    )
    from_courses = join_aggregates(
        choices, term_pairs, ["student_id", "term_id"]
    ).selectExpr("student_id", "next_term", "course_id AS from_course_id")
    to_courses = choices.selectExpr(
        "student_id", "term_id AS next_term", "course_id AS to_course_id"
    )
    transitions = tiled_join(to_courses, from_courses, ["student_id", "next_term"])
    return materialize(
        repartition_by_row_count(
            transitions, ["from_course_id", "to_course_id", "student_id"], row_count
        )
        .groupBy("from_course_id", "to_course_id")
        .agg(count_distinct("student_id").alias("movers"))
    )


def frequent_course_sets(
    spark: SparkSession, source: Source, min_baskets: int = 5
) -> DataFrame:
    """Find course pairs and triples often taken together, to help avoid timetable conflicts.

    A basket is one student's courses in one term. ``course_3`` is null for a pair.
    """
    db = open_registry(spark, source)
    choices = get_course_choices(db, get_offerings_with_term(db))
    itemsets = find_frequent_itemsets(
        choices, ["student_id", "term_id"], "course_id", min_baskets
    )
    return itemsets.toDF("course_1", "course_2", "course_3", "baskets")


def similar_courses(
    spark: SparkSession, source: Source, threshold: float = 0.4
) -> DataFrame:
    """Find course pairs with high student overlap, as candidates for joint planning.

    Uses the Jaccard similarity of the student sets. Reported values are exact, but the false
    negative rate is about 0.5% for pairs at the threshold and lower above it.
    """
    db = open_registry(spark, source)
    enrollments = get_student_enrollments(
        db, db.existing(db.offerings, "courses"), is_active()
    )
    pairs = find_similar_pairs(enrollments, "course_id", "student_id", threshold)
    return pairs.toDF("course_1", "course_2", "shared_students", "similarity")
