"""Predict drop risk and final grades for the latest term's enrollments."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, exp, explode, greatest, least, lit

from rollbook.model.policy import HIGHEST_GRADE, LOWEST_GRADE, PASS_MARK
from rollbook.prediction.track_records import (
    FEATURES,
    OutcomeDatasets,
    build_outcome_datasets,
)
from rollbook.sources.registry import Source, open_registry
from rollbook.sources.releases import latest_release
from rollbook.sources.scratch import materialize

_REG_PARAM = 1e-3

# Round weights so that scores don't depend on the floating-point summation order across tasks.
_DECIMAL_PLACES = 6


def predict_drop_risk(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Train a drop risk model on earlier terms and score the latest term's enrollments.

    Fits and saves a logistic regression on historical features, then computes ``risk`` with the
    saved model. ``dropped`` is the observed outcome to date, for evaluating the model.
    """
    datasets = build_outcome_datasets(open_registry(spark, source))
    estimator = LogisticRegression(regParam=_REG_PARAM)
    scored_df = _fit_and_score(estimator, datasets, "drop", (0, 1), output_dir)
    return scored_df.select(
        "enrollment_id",
        col("drop").cast("boolean").alias("dropped"),
        (1 / (1 + exp(-col("score")))).alias("risk"),
    )


def predict_final_grade(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Train on earlier terms and predict the grade of each active enrollment in the latest term.

    Fits and saves a linear regression on historical features, then computes ``predicted_grade``
    with the saved model. ``actual_grade`` is populated for enrollments that are already completed.
    """
    datasets = build_outcome_datasets(open_registry(spark, source))
    estimator = LinearRegression(regParam=_REG_PARAM, solver="normal")
    scored_df = _fit_and_score(
        estimator, datasets, "grade", (PASS_MARK, HIGHEST_GRADE), output_dir
    )
    clamped_grade = least(greatest("score", lit(LOWEST_GRADE)), lit(HIGHEST_GRADE))
    return scored_df.filter(col("drop") == 0).select(
        "enrollment_id",
        col("grade").alias("actual_grade"),
        clamped_grade.alias("predicted_grade"),
    )


def _fit_and_score(
    estimator: Estimator,
    datasets: OutcomeDatasets,
    label_col: str,
    prior_labels: Sequence[float],
    output_dir: str | None,
) -> DataFrame:
    """Fit on historical data, publish and reload the model, and add ``score`` to the current rows.

    `prior_labels` are the labels of a few synthetic rows with all-zero features. They are negligible
    next to real history, but let the model fit when history is empty or has no variation.
    """
    spark = datasets.history.sparkSession
    synthetic_df = spark.range(1, numPartitions=1).select(
        explode(lit(list(prior_labels))).alias(label_col)
    )
    labeled_df = datasets.history.dropna(subset=label_col).select(label_col, *FEATURES)
    train_df = materialize(
        labeled_df.unionByName(synthetic_df, allowMissingColumns=True).fillna(0)
    )
    feature_vector = array_to_vector(array(*FEATURES)).alias("features")
    model = estimator.fit(
        train_df.select(col(label_col).cast("double").alias("label"), feature_vector)
    )

    output = latest_release(spark, output_dir)
    model_name = f"{label_col}_model"
    model_path = output.unused_part(model_name)
    model.save(f"{output.folder}/{model_path}")
    release = output.publish(notes={model_name: model_path})
    saved_model = type(model).load(f"{release.folder}/{release.notes[model_name]}")
    weights = saved_model.coefficients.toArray().round(_DECIMAL_PLACES).tolist()
    weighted_features = (
        col(name) * weight for name, weight in zip(FEATURES, weights, strict=True)
    )
    return datasets.current.withColumn(
        "score", sum(weighted_features) + round(saved_model.intercept, _DECIMAL_PLACES)
    )
