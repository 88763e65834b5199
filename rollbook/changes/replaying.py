"""Rebuild historical state by replaying valid changes by event time. Offerings start empty."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_add, lag, max_by, struct, when

from rollbook.functions.statuses import is_enrolled
from rollbook.model.tables import ENROLLMENT_KEY
from rollbook.operators.numbering import (
    number_rows,
    renumber_within_groups,
    with_offset_row,
)
from rollbook.plans.feed import EVENT_ORDER, valid_changes
from rollbook.plans.terms import get_offerings_with_term
from rollbook.sources.registry import Source, open_registry
from rollbook.sources.releases import publish_table


def enrollment_history(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish and return each enrollment's versions with their validity intervals (SCD Type 2).

    A change starts a new version unless it repeats the previous status and grade. ``changes``
    counts the changes merged into a version, and ``valid_to`` is null for the current version.
    Adjacent rows are looked up by row number instead of a window, so a hot key can't stall a task.
    """
    db = open_registry(spark, source)
    state_cols = [*ENROLLMENT_KEY, "status", "final_grade"]
    changes = valid_changes(db, db.changes).select(*state_cols, *EVENT_ORDER).distinct()
    numbered_changes = number_rows(
        changes, [*ENROLLMENT_KEY, *EVENT_ORDER], "place", start=0
    )
    version_starts = (
        with_offset_row(numbered_changes, "place", -1, state_cols, "before")
        .filter(~col("before").eqNullSafe(struct(*state_cols)))
        .select(*state_cols, "changed_at", "place")
    )
    versions = with_offset_row(
        number_rows(version_starts, ["place"], "version"),
        "version",
        1,
        version_starts.columns,
        "next",
    )
    same_key_sql = " AND ".join(
        f"next.{column} = {column}" for column in ENROLLMENT_KEY
    )
    history = renumber_within_groups(versions, ENROLLMENT_KEY, "version").selectExpr(
        *ENROLLMENT_KEY,
        "int(version) AS version",
        "status",
        "final_grade",
        "changed_at AS valid_from",
        f"CASE WHEN {same_key_sql} THEN next.changed_at END AS valid_to",
        f"coalesce(next.place, {numbered_changes.count()}) - place AS changes",
    )
    return publish_table(spark, output_dir, "enrollment_history", history)


def census_snapshot(
    spark: SparkSession, source: Source, census_day: int = 14
) -> DataFrame:
    """Count each offering's enrolled students as of its census, with and without late data.

    The census is at midnight, `census_day` days after the term starts. Late data means changes
    that occurred before the census but were received afterwards.
    """
    db = open_registry(spark, source)
    census_at = date_add("start_date", census_day).cast("timestamp_ntz")
    offerings = get_offerings_with_term(db).select(
        "offering_id", census_at.alias("census_at")
    )
    changed_before_census = col("changed_at") < col("census_at")
    received_before_census = col("received_at") < col("census_at")

    def is_enrolled_as_of(cutoff_filter: Column) -> Column:
        return max_by(is_enrolled(), when(cutoff_filter, struct(*EVENT_ORDER)))

    return (
        valid_changes(db, db.changes)
        .join(offerings, "offering_id")
        .groupBy(*ENROLLMENT_KEY, "census_at")
        .agg(
            is_enrolled_as_of(changed_before_census & received_before_census).alias(
                "as_known"
            ),
            is_enrolled_as_of(changed_before_census).alias("final"),
        )
        .groupBy("offering_id", "census_at")
        .agg(
            count_if("as_known").alias("enrolled_as_known"),
            count_if("final").alias("enrolled_final"),
        )
    )


def daily_seat_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each offering's end-of-day occupied seat count for every day with a change.

    Changes are pre-aggregated per enrollment key and day, so both windows operate on daily rows.
    """
    db = open_registry(spark, source)
    change_date = col("changed_at").cast("date").alias("change_date")
    enrolled_at_day_end = max_by(is_enrolled().cast("int"), struct(*EVENT_ORDER))
    enrollment_window = Window.partitionBy(ENROLLMENT_KEY).orderBy("change_date")
    offering_window = Window.partitionBy("offering_id").orderBy("change_date")
    return (
        valid_changes(db, db.changes)
        .groupBy(*ENROLLMENT_KEY, change_date)
        .agg(enrolled_at_day_end.alias("held"))
        .withColumn(
            "gained", col("held") - lag("held", default=0).over(enrollment_window)
        )
        .groupBy("offering_id", "change_date")
        .agg(F.sum("gained").alias("net_change"))
        .withColumn("seats_held", F.sum("net_change").over(offering_window))
        .join(db.offerings, "offering_id")
        .withColumn("is_full", col("seats_held") >= col("capacity"))
        .select("offering_id", "change_date", "seats_held", "net_change", "is_full")
    )
