"""A materialized per-offering grade summary, updated incrementally as grades are posted."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    expr,
    isnull,
    lit,
    struct,
    xxhash64,
)

from rollbook.functions.statuses import is_graded, is_pass
from rollbook.model.tables import ENROLLMENT_KEY
from rollbook.operators.frames import union_all
from rollbook.operators.merge import last_per_key, filter_matching_keys
from rollbook.operators.skew import join_aggregates
from rollbook.plans.feed import EVENT_ORDER, grade_postings
from rollbook.sources.registry import Registry, Source, open_registry
from rollbook.sources.releases import latest_release
from rollbook.sources.scratch import materialize

_BASIS = "grade_summary_basis"
_MEASURES = {
    "graded_before": "bigint",
    "graded": "bigint",
    "passes": "bigint",
    "grade_sum": "decimal(20,2)",
}


def refresh_grade_summary(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh and return each offering's grade count, pass count and grade sum.

    The first run aggregates the stored enrollments and saves that count as ``graded_before``.
    Each run then retracts the old contributions of enrollments with new postings and adds the new
    ones. Postings are logged in ``applied_postings`` with the summary, so reruns are idempotent and
    a correction retracts exactly the posting it replaces. A checksum of the stored tables is saved
    with the summary; if it changes, the summary is rebuilt and its log is reset.
    """
    db = open_registry(spark, source)
    release = latest_release(spark, output_dir)
    checksum = _checksum(db)
    if release.notes.get(_BASIS) != checksum:
        baseline = _summary_contributions(db.enrollments, lit(1)).withColumn(
            "graded_before", lit(1)
        )
        summary = db.existing(_aggregate_contributions(baseline), "course_offerings")
        release = release.publish({"grade_summary": summary}, notes={_BASIS: checksum})

    postings = materialize(grade_postings(db))
    matched_enrollments = materialize(
        filter_matching_keys(db.enrollments, postings, ENROLLMENT_KEY)
    )
    postings = _with_affected_row_count(postings, matched_enrollments)
    applied_postings = (
        release["applied_postings"]
        if "applied_postings" in release
        else postings.limit(0)
    )
    latest_applied = last_per_key(applied_postings, ENROLLMENT_KEY, EVENT_ORDER)
    new_postings = materialize(
        postings.join(
            latest_applied.select(*ENROLLMENT_KEY, struct(*EVENT_ORDER).alias("last")),
            ENROLLMENT_KEY,
            "left",
        )
        .filter(isnull("last") | (struct(*EVENT_ORDER) > col("last")))
        .drop("last")
    )
    deltas = [
        _summary_contributions(
            join_aggregates(
                matched_enrollments, latest_applied, ENROLLMENT_KEY, "left_anti"
            ),
            lit(-1),
        ),
        _summary_contributions(
            latest_applied.join(new_postings, ENROLLMENT_KEY, "left_semi"),
            -col("seat_rows"),
        ),
        _summary_contributions(new_postings, col("seat_rows")),
    ]
    summary = _aggregate_contributions(union_all([release["grade_summary"], *deltas]))
    release = release.publish(
        {"grade_summary": summary.filter("graded_before > 0 OR graded > 0")},
        append={"applied_postings": new_postings},
        continued=["grade_summary"],
        logs={"applied_postings": ["grade_summary"]},
    )
    return release["grade_summary"]


def _checksum(db: Registry) -> str:
    """Compute an order-independent checksum of the summary's inputs, excluding the change feed."""
    tables = [db.enrollments, db.ids("course_offerings"), db.ids("students")]
    hashes = union_all(
        df.select(
            xxhash64(lit(table_index), "*", *map(isnull, df.columns)).alias("hash")
        )
        for table_index, df in enumerate(tables)
    )
    return "{}:{}".format(*hashes.agg(count("*"), bit_xor("hash")).first())


def _with_affected_row_count(postings: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Add ``seat_rows``, the number of enrollment rows a posting updates, or 1 for an insert."""
    row_counts = enrollments.groupBy(ENROLLMENT_KEY).agg(count("*").alias("seat_rows"))
    return postings.join(row_counts, ENROLLMENT_KEY, "left").fillna({"seat_rows": 1})


def _summary_contributions(df: DataFrame, weight: Column) -> DataFrame:
    """Return each graded row's contribution to the summary, multiplied by `weight`."""
    return df.filter(is_graded()).select(
        "offering_id",
        weight.alias("graded"),
        (is_pass().cast("int") * weight).alias("passes"),
        (col("final_grade") * weight).cast(_MEASURES["grade_sum"]).alias("grade_sum"),
    )


def _aggregate_contributions(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("offering_id").agg(
        *(
            expr(f"CAST(coalesce(sum({name}), 0) AS {sql_type}) AS {name}")
            for name, sql_type in _MEASURES.items()
        )
    )
