"""Cluster students into segments for advising."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from rollbook.functions.numbers import to_hundredths
from rollbook.functions.statuses import has_valid_status, is_dropped, is_graded
from rollbook.plans.coursework import repartition_by_student, get_enrollments
from rollbook.session import run_concurrently
from rollbook.sources.registry import Registry, Source, open_registry
from rollbook.sources.releases import publish_table
from rollbook.sources.scratch import materialize

_FEATURES = ("avg_grade", "drop_share", "course_load")
_MIN_PARTITIONS = 4


def student_segments(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    segments: int = 5,
    restarts: int = 3,
    max_iterations: int = 300,
    tolerance: float = 0.01,
    students_per_task: int = 100_000,
) -> DataFrame:
    """Cluster graded students into advising groups by grades, drops and course load.

    Runs k-means on the standardized features with `restarts` seeds and keeps the lowest-cost model.
    Segments are numbered by ascending average grade, and their means are published as
    ``segment_means``. Results are deterministic for the same tables, regardless of file layout.

    Args:
        tolerance: A run has converged once no center moves by more standard deviations than this.
        students_per_task: Target partition size. Initial centers are sampled per partition, so this
            also acts as a seed.

    Raises:
        RuntimeError: If no run has converged before `max_iterations`.
    """
    profiles = materialize(_build_student_profiles(open_registry(spark, source)))
    segmented_df = profiles.withColumn("segment", lit(0))
    if student_count := profiles.count():
        features_df = profiles.withColumn("features", _scale_features(profiles))
        # The default solver fails when there are fewer distinct points than segments.
        estimators = [
            KMeans(
                k=segments,
                seed=seed,
                maxIter=max_iterations,
                tol=tolerance,
                solver="row",
            )
            for seed in range(restarts)
        ]
        model = _fit_best_kmeans(
            features_df, estimators, student_count, students_per_task
        )
        centers = [tuple(center) for center in model.clusterCenters()]
        segment_ids = lit([sorted(centers).index(center) for center in centers])
        segmented_df = model.transform(features_df).select(
            *profiles.columns, segment_ids[col("prediction")].alias("segment")
        )
    segment_means = segmented_df.groupBy("segment").agg(
        count("*").alias("students"), *(avg(name).alias(name) for name in _FEATURES)
    )
    publish_table(spark, output_dir, "segment_means", segment_means)
    return segmented_df


def _build_student_profiles(db: Registry) -> DataFrame:
    grade = when(is_graded(), to_hundredths("final_grade"))
    enrollments = get_enrollments(
        db, db.existing(db.offerings, "terms"), has_valid_status()
    )
    profiles = (
        repartition_by_student(db, enrollments)
        .groupBy("student_id")
        .agg(
            try_divide(F.sum(grade), 100 * count(grade)).alias("avg_grade"),
            (count_if(is_dropped()) / count("*")).alias("drop_share"),
            (count("*") / count_distinct("term_id")).alias("course_load"),
        )
    )
    return db.existing(profiles.dropna(subset="avg_grade"), "students")


def _fit_best_kmeans(
    features_df: DataFrame,
    estimators: list[KMeans],
    student_count: int,
    students_per_task: int,
) -> KMeansModel:
    # Initialization samples by row position, so partitioning and order must depend only on the data.
    num_partitions = max(_MIN_PARTITIONS, student_count // students_per_task)
    sorted_df = features_df.repartition(
        num_partitions, "student_id"
    ).sortWithinPartitions("student_id")
    models = run_concurrently(
        features_df.sparkSession,
        [partial(kmeans.fit, sorted_df) for kmeans in estimators],
    )
    models = [model for model in models if model.summary.numIter < model.getMaxIter()]
    if not models:
        raise RuntimeError(
            "k-means has not converged; raise max_iterations or the tolerance"
        )
    return min(
        models, key=lambda model: round(model.summary.trainingCost / student_count, 9)
    )


def _scale_features(profiles: DataFrame) -> Column:
    """Return the feature vector scaled to unit standard deviation. Constant features become 0."""
    stddevs = profiles.agg(
        *(F.round(stddev_pop(name), 9) for name in _FEATURES)
    ).first()
    scaled_features = [
        col(name) / stddev if stddev else lit(0.0)
        for name, stddev in zip(_FEATURES, stddevs, strict=True)
    ]
    return array_to_vector(array(*scaled_features))
