"""Streaming tables maintained from the change feed: changes, enrollments and seat counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from rollbook.functions.labels import fullness
from rollbook.functions.numbers import or_zero, integer_divide
from rollbook.functions.statuses import is_enrolled
from rollbook.model.policy import ENROLLED
from rollbook.model.tables import ENROLLMENT_KEY
from rollbook.operators.merge import last_per_key
from rollbook.operators.skew import find_hot_keys, salted_left_join
from rollbook.plans.feed import (
    EVENT_ORDER,
    newest_per_seat,
    valid_changes,
    with_reasons,
)
from rollbook.plans.meetings import get_held_seats
from rollbook.plans.terms import get_term_offerings
from rollbook.sources.registry import Registry, Source, open_registry
from rollbook.sources.releases import Release, latest_release
from rollbook.sources.scratch import staged
from rollbook.streaming.feed import AVAILABLE_FILES, Feed, deduplicate_changes
from rollbook.streaming.keyed_table import KeyedTable
from rollbook.streaming.lookups import LookupCache

CURRENT_ENROLLMENTS = KeyedTable(
    "current_enrollments", ENROLLMENT_KEY, newest_by=EVENT_ORDER
)
SEAT_COUNTS = KeyedTable("seat_counts", ["offering_id"])
_SEAT_STATES = KeyedTable("seat_states", ENROLLMENT_KEY, newest_by=EVENT_ORDER)

_EVENT_COLUMNS = ("change_id", "changed_at")
# Stored rows have no change event. Nulls sort first, so any change supersedes them.
_NULL_EVENT_EXPRS = (
    "bigint(NULL) AS change_id",
    "CAST(NULL AS timestamp_ntz) AS changed_at",
)
_CHANGES_PER_FILE = 250_000


def stream_ingest_changes(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    feed: Feed = AVAILABLE_FILES,
) -> DataFrame:
    """Ingest each change exactly once, enriched with its term and partitioned by date received.

    Changes are not validated. A change is late if received more than an hour after its event time.
    """
    offering_terms = open_registry(spark, source).offerings.select(
        "offering_id", "term_id"
    )
    hot_keys = find_hot_keys(feed.landed(spark, source), "offering_id")
    changes = deduplicate_changes(feed.deliveries(spark, source))
    enriched = salted_left_join(
        changes, offering_terms, "offering_id", hot_keys, "change_id"
    ).selectExpr(
        "change_id",
        *ENROLLMENT_KEY,
        "status",
        "final_grade",
        "changed_at",
        "term_id",
        "date(received_at) AS received_on",
        "received_at > changed_at + INTERVAL 1 HOUR AS is_late",
    )
    # Ids are assigned on receipt, so a low-volume day gets one file and a high-volume day is split.
    id_bucket = integer_divide(col("change_id"), _CHANGES_PER_FILE)
    repartitioned = enriched.repartition("received_on", id_bucket)
    output = latest_release(spark, output_dir)
    return feed.append_to_files(
        repartitioned, output, "landed_changes", partition_by=["received_on"]
    )


def stream_upsert_enrollments(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    feed: Feed = AVAILABLE_FILES,
) -> DataFrame:
    """Upsert the latest event per offering and student, regardless of arrival order.

    The table is initialized from the stored enrollments, deduplicated to the last row per key.
    Invalid changes are appended to ``invalid_changes``.
    """
    columns = [*ENROLLMENT_KEY, "status", "final_grade"]
    output = latest_release(spark, output_dir)
    if CURRENT_ENROLLMENTS.name not in output:
        enrollments = open_registry(spark, source).enrollments.dropna(
            subset=ENROLLMENT_KEY
        )
        snapshot = last_per_key(
            enrollments, ENROLLMENT_KEY, ["enrollment_id"]
        ).selectExpr(*columns, *_NULL_EVENT_EXPRS)
        output = CURRENT_ENROLLMENTS.upsert(output, snapshot).commit()

    lookups = LookupCache()

    def process_batch(release: Release, batch: DataFrame) -> Release:
        db = lookups.parents_of(open_registry(spark, source), batch)
        with staged(spark, with_reasons(db, batch)) as validated:
            latest_changes = newest_per_seat(
                validated.filter(isnull("reasons"))
            ).select(*columns, *_EVENT_COLUMNS)
            draft = release.draft(
                append={"invalid_changes": validated.filter(isnotnull("reasons"))}
            )
            return CURRENT_ENROLLMENTS.upsert(draft, latest_changes)

    changes = deduplicate_changes(feed.deliveries(spark, source))
    release = feed.publish_batches(
        changes, output, CURRENT_ENROLLMENTS.name, process_batch
    )
    return CURRENT_ENROLLMENTS.read(release)


def stream_capacity_status(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    feed: Feed = AVAILABLE_FILES,
) -> DataFrame:
    """Maintain live seat counts and capacity status for the offerings of the latest term.

    Counts are initialized from the stored enrollments, one seat per existing student. Each batch
    applies deltas only for seats with a newer event, so duplicate and stale changes are ignored.
    """
    output = latest_release(spark, output_dir)
    if SEAT_COUNTS.name not in output:
        output = _initialize_seat_counts(open_registry(spark, source), output).commit()

    lookups = LookupCache()

    def process_batch(release: Release, batch: DataFrame) -> Release:
        return _upsert_seat_counts(
            lookups.parents_of(open_registry(spark, source), batch), release, batch
        )

    release = feed.publish_batches(
        feed.deliveries(spark, source), output, SEAT_COUNTS.name, process_batch
    )
    return SEAT_COUNTS.read(release)


def _initialize_seat_counts(db: Registry, release: Release) -> Release:
    offerings = get_term_offerings(db)
    snapshot = get_held_seats(db, offerings).selectExpr(
        *ENROLLMENT_KEY, f"'{ENROLLED}' AS status", *_NULL_EVENT_EXPRS
    )
    seeded = _SEAT_STATES.upsert(release, snapshot)
    deltas = _SEAT_STATES.read(seeded).withColumn("gained", lit(1))
    counts = _apply_seat_deltas(offerings.withColumn("enrolled_now", lit(0)), deltas)
    return SEAT_COUNTS.upsert(seeded, counts)


def _upsert_seat_counts(db: Registry, release: Release, batch: DataFrame) -> Release:
    counts = SEAT_COUNTS.read(release, among=batch)
    previous_states = _SEAT_STATES.read(release, among=batch).select(
        *ENROLLMENT_KEY,
        struct(*EVENT_ORDER).alias("last_event"),
        is_enrolled().cast("int").alias("held"),
    )
    new_changes = (
        newest_per_seat(valid_changes(db, batch))
        .join(counts, "offering_id", "left_semi")
        .join(previous_states, ENROLLMENT_KEY, "left")
        .filter(isnull("last_event") | (struct(*EVENT_ORDER) > col("last_event")))
        .withColumn("gained", is_enrolled().cast("int") - or_zero("held"))
    )
    with staged(release.spark, new_changes) as deltas:
        updated = _SEAT_STATES.upsert(
            release, deltas.select(*ENROLLMENT_KEY, "status", *_EVENT_COLUMNS)
        )
        return SEAT_COUNTS.upsert(updated, _apply_seat_deltas(counts, deltas))


def _apply_seat_deltas(counts: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add the seats ``gained`` in `deltas` to each offering's count and recompute its status."""
    net_deltas = deltas.groupBy("offering_id").agg(F.sum("gained").alias("gained"))
    enrolled = col("enrolled_now") + or_zero("gained")
    return (
        counts.join(net_deltas, "offering_id", "left")
        .select("offering_id", "capacity", enrolled.alias("enrolled_now"))
        .withColumn("seats_left", col("capacity") - col("enrolled_now"))
        .withColumn("capacity_status", fullness(col("seats_left")))
    )
