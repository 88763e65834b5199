"""Forecast enrollment demand for each course."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, row_number

from rollbook.functions.numbers import or_zero
from rollbook.plans.coursework import compute_course_demand
from rollbook.plans.terms import TERM_ORDER, get_reporting_term
from rollbook.sources.registry import Source, open_registry
from rollbook.sources.scratch import materialize


def forecast_course_demand(
    spark: SparkSession, source: Source, decay: float = 0.3
) -> DataFrame:
    """Forecast each course's latest-term enrollments from earlier terms, for capacity planning.

    Uses exponential smoothing: a weighted mean of demand in the course's past terms, each weighted
    `decay` times as much as the next. A new course falls back to the historical average demand per
    section times its section count. ``actual`` is the demand to date, for evaluating the forecast.
    """
    db = open_registry(spark, source)
    term = get_reporting_term(db)
    demand = materialize(compute_course_demand(db))
    history = demand.filter(col("start_date") < term.start_date)

    recency_window = Window.partitionBy("course_id").orderBy(*map(desc, TERM_ORDER))
    smoothed_df = (
        history.withColumn(
            "weight", F.pow(lit(decay), row_number().over(recency_window) - 1)
        )
        .groupBy("course_id")
        .agg(
            count("*").alias("history_terms"),
            (F.sum(col("weight") * col("demand")) / F.sum("weight")).alias("level"),
        )
    )
    avg_section_demand = history.agg(F.sum("demand") / F.sum("sections")).scalar()
    return (
        demand.filter(col("term_id") == term.term_id)
        .join(smoothed_df, "course_id", "left")
        .select(
            "course_id",
            or_zero("history_terms").alias("history_terms"),
            col("demand").alias("actual"),
            coalesce("level", avg_section_demand * col("sections"), lit(0.0)).alias(
                "forecast"
            ),
        )
    )
