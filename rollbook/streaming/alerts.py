"""Alerts on incoming registrations, checked against the stored tables at processing time."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from rollbook.functions.statuses import is_completed, is_enrolled
from rollbook.model.tables import ENROLLMENT_KEY
from rollbook.operators.intervals import overlap_join
from rollbook.plans.coursework import (
    repartition_by_student,
    get_enrollments,
    find_unmet_prerequisites,
)
from rollbook.plans.meetings import with_meetings
from rollbook.session import run_concurrently
from rollbook.sources.registry import Registry, Source, open_registry
from rollbook.sources.releases import Release, latest_release
from rollbook.sources.scratch import discard, materialize, materialized
from rollbook.streaming.feed import AVAILABLE_FILES, Feed, deduplicate_changes
from rollbook.streaming.lookups import LookupCache


def stream_prerequisite_alerts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    feed: Feed = AVAILABLE_FILES,
) -> DataFrame:
    """Emit an alert for each direct prerequisite that a registering student hasn't passed.

    Only completions in the stored tables count, and a later drop does not retract an alert.
    """
    table_name = "prerequisite_alerts"
    return _run_alert_stream(
        spark,
        source,
        output_dir,
        feed,
        table_name,
        is_completed(),
        _find_missing_prerequisites,
    )


def stream_clash_alerts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    feed: Feed = AVAILABLE_FILES,
) -> DataFrame:
    """Emit an alert for each stored same-term enrollment whose schedule overlaps a registration."""
    return _run_alert_stream(
        spark,
        source,
        output_dir,
        feed,
        "clash_alerts",
        is_enrolled(),
        _find_schedule_conflicts,
    )


def _run_alert_stream(
    spark: SparkSession,
    source: Source,
    output_dir: str | None,
    feed: Feed,
    table_name: str,
    enrollment_filter: Column,
    find_alerts: Callable[[Registry, DataFrame, LookupCache], DataFrame],
) -> DataFrame:
    """Run `find_alerts` on each batch of new registrations and append the result to `table_name`.

    The callback receives a registry filtered to the batch's students, their enrollments matching
    `enrollment_filter`, and the referenced offerings. It looks up any other tables it needs.
    """
    lookups = LookupCache()

    @materialized
    def compute_alerts(batch_df: DataFrame) -> DataFrame:
        db = open_registry(spark, source)
        db = lookups.narrowed(db, batch_df, "student_id", "students", "enrollments")
        db = db.with_tables(
            enrollments=materialize(db.enrollments.filter(enrollment_filter))
        )
        offering_ids = batch_df.select("offering_id").union(
            db.enrollments.select("offering_id")
        )
        db = lookups.narrowed(db, offering_ids, "offering_id", "course_offerings")
        return find_alerts(
            db.with_tables(course_offerings=materialize(db.offerings)),
            batch_df,
            lookups,
        )

    def apply_batch(release: Release, batch_df: DataFrame) -> Release:
        draft = release.draft(append={table_name: (alerts := compute_alerts(batch_df))})
        discard(alerts)
        return draft

    registrations = deduplicate_changes(
        feed.deliveries(spark, source)
        .filter(is_enrolled())
        .select("change_id", *ENROLLMENT_KEY)
        .dropna()
    )
    return feed.publish_batches(
        registrations, latest_release(spark, output_dir), table_name, apply_batch
    )[table_name]


def _find_missing_prerequisites(
    db: Registry, registrations: DataFrame, lookups: LookupCache
) -> DataFrame:
    db = lookups.narrowed(db, db.offerings, "course_id", "course_prerequisites")
    course_ids = db.prerequisites.selectExpr(
        "explode(array(course_id, prereq_course_id)) AS course_id"
    )
    db = lookups.narrowed(db, course_ids, "course_id", "courses")
    valid_registrations = db.existing(registrations, "students").join(
        db.offerings, "offering_id"
    )
    unmet_prerequisites = find_unmet_prerequisites(db, valid_registrations)
    return unmet_prerequisites.select(
        "change_id", "student_id", "enrolled_course", "missing_prereq"
    )


def _find_schedule_conflicts(
    db: Registry, registrations: DataFrame, lookups: LookupCache
) -> DataFrame:
    db = lookups.narrowed(db, db.offerings, "offering_id", "schedule_sessions")
    offering_terms = db.offerings.select("offering_id", "term_id")
    new_enrollments = (
        registrations.select(ENROLLMENT_KEY)
        .distinct()
        .join(offering_terms, "offering_id")
    )
    active_enrollments = repartition_by_student(
        db, get_enrollments(db, offering_terms, is_enrolled())
    )
    existing_enrollments = active_enrollments.select(
        *ENROLLMENT_KEY, "term_id"
    ).distinct()
    # Materialize both sides because each is read twice: to estimate the join size and to run it.
    weekly_schedules = run_concurrently(
        registrations.sparkSession,
        [
            partial(materialize, with_meetings(db, df))
            for df in (new_enrollments, existing_enrollments)
        ],
    )
    conflicts = (
        overlap_join(*weekly_schedules, ["student_id", "term_id", "day_of_week"])
        .filter("offering_id_1 <> offering_id_2")
        .groupBy("student_id", "offering_id_1", "offering_id_2")
        .agg(count_distinct("day_of_week"))
        .toDF("student_id", "offering_id", "held_offering_id", "clash_days")
    )
    return registrations.join(conflicts, ENROLLMENT_KEY).select(
        "change_id", *conflicts.columns
    )
