"""Streaming analytics on registration traffic: hourly activity, visits and quick drops."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    window,
)

from rollbook.functions.statuses import is_completed, is_dropped, is_enrolled
from rollbook.model.tables import ENROLLMENT_KEY
from rollbook.operators.frames import union_all
from rollbook.operators.intervals import assign_interval_groups
from rollbook.sources.registry import Source
from rollbook.sources.releases import Release, latest_release
from rollbook.streaming.feed import AVAILABLE_FILES, Feed, deduplicate_changes
from rollbook.streaming.keyed_table import KeyedTable

HOURLY_ACTIVITY = KeyedTable("hourly_activity", ["window_start"])
VISITS = KeyedTable(
    "registration_visits", ["student_id", "first_at"], found_by=["student_id"]
)

VISIT_GAP = "30 minutes"

_BUSY_SEATS = 100


def stream_hourly_activity(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    feed: Feed = AVAILABLE_FILES,
) -> DataFrame:
    """Count changes in one-hour event-time windows that slide every 15 minutes.

    Each batch upserts the windows it affects, so a late change updates all four of its windows.
    """
    windowed_counts = (
        deduplicate_changes(feed.deliveries(spark, source))
        .groupBy(window("changed_at", "1 hour", "15 minutes"))
        .agg(
            count("*").alias("changes"),
            count_if(is_enrolled()).alias("registrations"),
            count_if(is_completed()).alias("completions"),
            count_if(is_dropped()).alias("drops"),
        )
        .selectExpr("window.start AS window_start", "* EXCEPT (window)")
    )
    output = latest_release(spark, output_dir)
    release = feed.publish_batches(
        windowed_counts,
        output,
        HOURLY_ACTIVITY.name,
        HOURLY_ACTIVITY.upsert,
        mode="update",
    )
    return HOURLY_ACTIVITY.read(release)


def stream_registration_visits(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    feed: Feed = AVAILABLE_FILES,
) -> DataFrame:
    """Sessionize each student's registrations and drops using a 30-minute inactivity gap.

    Visits are never finalized: each batch is merged with its students' published visits, so a late
    change can extend a visit or merge two visits.
    """

    def apply_batch(release: Release, batch_df: DataFrame) -> Release:
        # Changes in one 30-minute window always share a visit, so pre-aggregate to shrink the sort.
        partial_visits = batch_df.groupBy(
            "student_id", window("first_at", VISIT_GAP)
        ).agg(*_visit_aggregations())
        if VISITS.name not in release:
            return VISITS.upsert(release, _merge_visits(partial_visits))
        published_visits = VISITS.read(release, among=batch_df)
        visits = _merge_visits(union_all([published_visits, partial_visits]))
        superseded_visits = published_visits.join(visits, list(VISITS.key), "left_anti")
        return VISITS.upsert(release, visits, deleted=superseded_visits)

    is_visit_event = isnotnull("student_id") & (is_enrolled() | is_dropped())
    events = deduplicate_changes(
        feed.deliveries(spark, source).filter(is_visit_event)
    ).select(
        "student_id",
        col("changed_at").alias("first_at"),
        col("changed_at").alias("last_at"),
        is_enrolled().cast("bigint").alias("registrations"),
        is_dropped().cast("bigint").alias("drops"),
    )
    output = latest_release(spark, output_dir)
    return VISITS.read(feed.publish_batches(events, output, VISITS.name, apply_batch))


def _visit_aggregations() -> list[Column]:
    return [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("registrations").alias("registrations"),
        F.sum("drops").alias("drops"),
    ]


def _merge_visits(partial_visits: DataFrame) -> DataFrame:
    intervals = partial_visits.withColumn(
        "open_until", expr(f"last_at + INTERVAL {VISIT_GAP}")
    )
    grouped_intervals = assign_interval_groups(
        intervals, ["student_id"], "first_at", "open_until"
    )
    return (
        grouped_intervals.groupBy("student_id", "run")
        .agg(*_visit_aggregations())
        .drop("run")
    )


def stream_quick_drops(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    feed: Feed = AVAILABLE_FILES,
    salts: int = 8,
) -> DataFrame:
    """Join registrations to drops of the same enrollment within 24 hours to detect seat holding.

    Either event may arrive first. Each drop is keyed by its own date and the previous date, so the
    join compares it only with registrations from those two days. To mitigate skew, registrations
    are hashed across `salts` salt values and drops are replicated to each, spreading a hot key over
    that many tasks. For days covered by the backlog at first startup, only hot keys are salted.
    The salted keys are part of the streaming state, so don't change `salts` for an `output_dir`.
    """
    output = latest_release(spark, output_dir)
    backlog_summary = feed.backlog_summary(
        source, output, "quick_drops", _find_hot_seats
    )
    salt_count = when(_is_known_cold_key(backlog_summary), 1).otherwise(salts)
    changes = feed.deliveries(spark, source).dropna(subset=ENROLLMENT_KEY)
    registrations = deduplicate_changes(changes.filter(is_enrolled())).selectExpr(
        *ENROLLMENT_KEY,
        "change_id AS enroll_change_id",
        "changed_at AS enrolled_at",
        "date(changed_at) AS day",
    )
    drops = deduplicate_changes(changes.filter(is_dropped())).selectExpr(
        *ENROLLMENT_KEY,
        "change_id AS drop_change_id",
        "changed_at AS dropped_at",
        "explode(array(date(changed_at), date(changed_at) - 1)) AS day",
    )
    hashed_salt = pmod(F.hash("enroll_change_id"), salt_count)
    exploded_salts = explode(sequence(lit(0), salt_count - 1))
    matches = (
        registrations.withColumn("salt", hashed_salt)
        .join(
            drops.withColumn("salt", exploded_salts), [*ENROLLMENT_KEY, "day", "salt"]
        )
        .filter("dropped_at BETWEEN enrolled_at AND enrolled_at + INTERVAL 24 HOURS")
        .select(
            "enroll_change_id",
            "drop_change_id",
            *ENROLLMENT_KEY,
            "enrolled_at",
            "dropped_at",
        )
    )
    return feed.append_to_files(matches, output, "quick_drops")


def _find_hot_seats(landed: DataFrame) -> dict:
    """Return hashes of the hot enrollment keys (``busy``) and the last received date (``until``)."""
    changes = landed.dropna(subset=ENROLLMENT_KEY).filter(is_enrolled() | is_dropped())
    summary = changes.selectExpr(
        f"approx_top_k(hash({', '.join(ENROLLMENT_KEY)}), {_BUSY_SEATS}).item AS busy",
        "string(date(max(received_at))) AS until",
    )
    return summary.first().asDict()


def _is_known_cold_key(backlog_summary: dict) -> Column:
    """Build a predicate for rows whose ``day`` the backlog covers and whose key is not hot."""
    is_covered = col("day") < lit(backlog_summary.get("until")).cast("date")
    return is_covered & ~F.hash(*ENROLLMENT_KEY).isin(backlog_summary.get("busy", []))
