"""Target-encoded student, course and instructor features for the enrollment outcome models.

Each feature is an entity's mean deviation from the global mean of an outcome, smoothed toward zero
when there is little history. Unseen entities therefore encode to exactly zero. Only terms that
start before the latest term are used, so its outcomes cannot leak into a prediction.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from rollbook.functions.statuses import has_valid_status, is_completed, is_dropped
from rollbook.operators.skew import join_aggregates
from rollbook.plans.coursework import get_student_enrollments
from rollbook.plans.terms import get_offerings_with_term, get_reporting_term
from rollbook.sources.registry import Registry
from rollbook.sources.scratch import materialize

_ENTITIES = ("student", "course", "instructor")

# Smoothing weight per outcome: the number of pseudo-observations at the global mean.
_PRIOR_WEIGHTS = {"drop": 8, "grade": 1}

FEATURES = [
    f"{entity}_{outcome}_record" for entity in _ENTITIES for outcome in _PRIOR_WEIGHTS
]


@dataclass(frozen=True)
class OutcomeDatasets:
    """Enrollments with `FEATURES` and their labels: ``drop`` (0 or 1) and ``grade``."""

    history: DataFrame
    current: DataFrame


def build_outcome_datasets(db: Registry) -> OutcomeDatasets:
    """Build the training set from earlier terms and the scoring set from the latest term."""
    term = get_reporting_term(db)
    offerings = db.existing(get_offerings_with_term(db), "courses")
    enrollments = materialize(
        get_student_enrollments(db, offerings, has_valid_status()).select(
            "enrollment_id",
            *(f"{entity}_id" for entity in _ENTITIES),
            "term_id",
            "start_date",
            is_dropped().cast("double").alias("drop"),
            when(is_completed(), col("final_grade")).alias("grade"),
        )
    )
    history = enrollments.filter(col("start_date") < term.start_date)
    means = history.agg(
        *(avg(outcome).alias(outcome) for outcome in _PRIOR_WEIGHTS)
    ).first()

    def with_target_encodings(df: DataFrame, is_training: bool) -> DataFrame:
        for entity in _ENTITIES:
            totals = history.groupBy(f"{entity}_id").agg(
                *(
                    F.sum(outcome).alias(f"{entity}_{outcome}_sum")
                    for outcome in _PRIOR_WEIGHTS
                ),
                *(
                    F.count(outcome).alias(f"{entity}_{outcome}_count")
                    for outcome in _PRIOR_WEIGHTS
                ),
            )
            df = join_aggregates(df, totals, f"{entity}_id", "left")
        feature_exprs = (
            _target_encoding_sql(
                entity, outcome, float(means[outcome] or 0), leave_own_out=is_training
            )
            for entity in _ENTITIES
            for outcome in _PRIOR_WEIGHTS
        )
        return df.selectExpr("enrollment_id", *_PRIOR_WEIGHTS, *feature_exprs)

    return OutcomeDatasets(
        with_target_encodings(history, is_training=True),
        with_target_encodings(
            enrollments.filter(col("term_id") == term.term_id), is_training=False
        ),
    )


def _target_encoding_sql(
    entity: str, outcome: str, mean: float, leave_own_out: bool
) -> str:
    """Build the SQL for one feature. Training rows need leave-one-out to avoid target leakage."""
    total = f"{entity}_{outcome}_sum"
    count = f"{entity}_{outcome}_count"
    if leave_own_out:
        total = f"({total} - coalesce(`{outcome}`, 0))"
        count = f"({count} - int(`{outcome}` IS NOT NULL))"
    deviation = f"(double({total}) - {count} * {mean!r}D) / ({count} + {_PRIOR_WEIGHTS[outcome]})"
    return f"coalesce({deviation}, 0) AS {entity}_{outcome}_record"
