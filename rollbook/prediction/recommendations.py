"""Recommend courses based on earlier students' course sequences."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    isnull,
    lead,
    lit,
    row_number,
    sequence,
    xxhash64,
)

from rollbook.operators.merge import filter_matching_keys
from rollbook.operators.numbering import number_within
from rollbook.plans.coursework import get_course_choices
from rollbook.plans.terms import TERM_ORDER, get_offerings_with_term, get_reporting_term
from rollbook.sources.registry import Source, open_registry
from rollbook.sources.scratch import materialize

_STUDENT_COURSE_KEY = ["student_id", "course_id"]


def recommend_courses(spark: SparkSession, source: Source, top: int = 5) -> DataFrame:
    """Recommend `top` of the latest term's courses to each returning student, ranked by score.

    Uses MinHash collaborative filtering. Each student term is assigned to a bucket (``circle``),
    the minimum hash of its courses, so two terms share a bucket with probability equal to their
    Jaccard similarity. A course's score is the number of times it followed a term in the same
    bucket as the student's last term. Remaining slots fall back to globally popular courses, which
    get negative scores. Courses that the student has already taken are excluded. No pairwise
    comparison of students or courses is needed.
    """
    db = open_registry(spark, source)
    term = get_reporting_term(db)
    history = get_course_choices(
        db, get_offerings_with_term(db).filter(col("start_date") < term.start_date)
    )
    current_offerings = db.offerings.filter(col("term_id") == term.term_id)
    eligible_choices = filter_matching_keys(history, current_offerings, ["course_id"])

    student_terms = _build_student_terms(history)
    transitions = student_terms.selectExpr(
        "student_id", "next_term AS term_id", "circle"
    )
    next_term_choices = eligible_choices.join(transitions, ["student_id", "term_id"])
    students = student_terms.filter(isnull("next_term"))
    peer_scores = _rank_peer_courses(
        next_term_choices, students, history, top
    ).withColumn("score", col("votes"))
    peer_recs = materialize(_select_top_n(peer_scores, top))

    global_bucket = {"circle": lit(0)}
    fallback_students = students.join(
        peer_recs.filter(col("position") == top), "student_id", "left_anti"
    )
    fallback_recs = (
        _rank_peer_courses(
            eligible_choices.withColumns(global_bucket),
            fallback_students.withColumns(global_bucket),
            history,
            top,
        )
        .join(peer_recs, _STUDENT_COURSE_KEY, "left_anti")
        .select(*_STUDENT_COURSE_KEY, (-1 / col("votes")).alias("score"))
    )
    return _select_top_n(peer_recs.drop("position").unionByName(fallback_recs), top)


def _build_student_terms(history: DataFrame) -> DataFrame:
    """Return one row per student and term.

    Each has its MinHash bucket (``circle``), ``next_term`` and cumulative course count (``so_far``).
    """
    term_window = Window.partitionBy("student_id").orderBy(TERM_ORDER)
    return materialize(
        history.groupBy("student_id", *TERM_ORDER)
        .agg(F.min(xxhash64("course_id")).alias("circle"), count("*").alias("courses"))
        .select(
            "student_id",
            "circle",
            lead("term_id").over(term_window).alias("next_term"),
            F.sum("courses").over(term_window).alias("so_far"),
        )
    )


def _rank_peer_courses(
    choices: DataFrame, students: DataFrame, history: DataFrame, top: int
) -> DataFrame:
    """Return the courses with the most ``votes`` in each student's bucket that they haven't taken.

    Limiting the rank to the student's past course count plus `top` guarantees that the best `top`
    remain after the courses already taken are excluded.
    """
    votes = choices.groupBy("circle", "course_id").agg(
        count("*").cast("double").alias("votes")
    )
    ranked_df = number_within(votes, ["circle"], [desc("votes"), "course_id"], "rank")
    return (
        students.withColumn("rank", explode(sequence(lit(1), col("so_far") + top)))
        .join(materialize(ranked_df), ["circle", "rank"])
        .join(history, _STUDENT_COURSE_KEY, "left_anti")
    )


def _select_top_n(scored_df: DataFrame, top: int) -> DataFrame:
    score_window = Window.partitionBy("student_id").orderBy(desc("score"), "course_id")
    position = row_number().over(score_window).alias("position")
    ranked_df = scored_df.select("student_id", position, "course_id", "score")
    return ranked_df.filter(col("position") <= top)
