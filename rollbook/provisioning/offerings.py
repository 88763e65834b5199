"""Create course offerings, assign instructors and schedule weekly sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, posexplode, try_mod, when

from rollbook.model import policy
from rollbook.model.tables import STORED_TABLES
from rollbook.operators.constraints import IntegrityError
from rollbook.operators.frames import conform_to_schema
from rollbook.operators.merge import assign_ids
from rollbook.operators.numbering import number_rows, number_within
from rollbook.plans.editing import Edit
from rollbook.plans.terms import (
    get_offerings_with_term_and_course,
    get_reporting_term,
    get_term_offerings,
)
from rollbook.sources.registry import Registry, Source, open_registry
from rollbook.sources.releases import publish_table


def offering_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Return each offering's term name and course code, as a lookup table for name-based loads."""
    offerings = get_offerings_with_term_and_course(open_registry(spark, source))
    return offerings.select("offering_id", "term", "course_code")


def plan_offerings(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    default_capacity: int = policy.ADDED_OFFERING_CAPACITY,
) -> DataFrame:
    """Append one offering for each planned term and course, and return the new offerings.

    The instructor with the lowest id is used as a placeholder; if there are no instructors, no
    offerings are created. A course planned for an unknown term gets a null ``term_id``.
    """
    edit = Edit(spark, source, output_dir)
    db = edit.db
    plan_lines = db.term_plans.join(db.courses, "course_code").join(
        db.terms.withColumnRenamed("name", "term_name"), "term_name", "left"
    )
    sections = (
        build_planned_sections(plan_lines, default_capacity)
        .withColumn(
            "instructor_id", db.instructors.agg(F.min("instructor_id")).scalar()
        )
        .dropna(subset="instructor_id")
    )
    sections_with_ids = assign_ids(
        sections, db.offerings, "offering_id", ["term_id", "course_code"]
    )
    new_offerings = conform_to_schema(
        sections_with_ids, STORED_TABLES["course_offerings"]
    )
    edit.publish(append={"course_offerings": new_offerings})
    return new_offerings


def repeat_offerings(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    term_id: int | None = None,
    into_term_id: int | None = None,
) -> DataFrame:
    """Append copies of a term's offerings with new ids, as a starting point for another term.

    The copies are assigned to `into_term_id`, or get a null ``term_id`` if it is omitted. Returns
    the copies with the source offering id in ``copied_from``.

    Raises:
        IntegrityError: If `into_term_id` does not match an existing term.
    """
    edit = Edit(spark, source, output_dir)
    db = edit.db
    if (
        into_term_id is not None
        and get_reporting_term(db, into_term_id).term_id is None
    ):
        raise IntegrityError(f"there is no term {into_term_id}")
    copies = (
        get_term_offerings(db, term_id)
        .withColumnRenamed("offering_id", "copied_from")
        .withColumn("term_id", lit(into_term_id).cast("bigint"))
    )
    copies_with_ids = assign_ids(copies, db.offerings, "offering_id", ["copied_from"])
    new_offerings = conform_to_schema(
        copies_with_ids, STORED_TABLES["course_offerings"]
    )
    edit.publish(append={"course_offerings": new_offerings})
    return copies_with_ids.select(*new_offerings.columns, "copied_from")


def round_robin_assign(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each term's offerings round-robin across all instructors, in course code order."""
    db = open_registry(spark, source)
    offerings = get_offerings_with_term_and_course(db).select(
        "offering_id", "term_id", "course_code"
    )
    ranked = number_within(
        offerings, ["term_id"], ["course_code", "offering_id"], "position"
    )
    return deal_to_instructors(db, ranked).select(
        *offerings.columns, "position", "instructor_id"
    )


def expand_sessions(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish and return a new timetable with two weekly sessions per offering."""
    offerings = open_registry(spark, source).ids("course_offerings")
    sessions = standard_week(number_rows(offerings, ["offering_id"], "rank"), "rank")
    return publish_table(spark, output_dir, "schedule_sessions", sessions)


def build_planned_sections(plan_lines: DataFrame, default_capacity: int) -> DataFrame:
    """Group resolved plan lines by term and course, keeping the latest positive capacity."""
    latest_capacity = max_by("capacity", when(col("capacity") > 0, col("plan_id")))
    return plan_lines.groupBy("term_id", "course_id", "course_code").agg(
        coalesce(latest_capacity, lit(default_capacity)).alias("capacity")
    )


def deal_to_instructors(db: Registry, queued: DataFrame) -> DataFrame:
    """Assign ``instructor_id`` round-robin by ``position``, or null if there are no instructors."""
    instructor_slots = number_rows(
        db.ids("instructors"), ["instructor_id"], "turn", start=0
    )
    slot = try_mod(col("position") - 1, lit(instructor_slots.count()))
    return (
        queued.withColumn("turn", slot)
        .join(instructor_slots, "turn", "left")
        .drop("turn")
    )


def standard_week(offerings: DataFrame, rank: str) -> DataFrame:
    """Generate two weekly sessions per offering, with days and times derived from its id.

    Even ids meet early in the week, and ids divisible by three meet in the morning. `rank` names a
    column that numbers the offerings from 1. Session ids are assigned to all first sessions before
    any second session.
    """
    offering_id = col("offering_id")
    days = when(offering_id % 2 == 0, lit(list(policy.EARLY_WEEK_DAYS))).otherwise(
        lit(list(policy.LATE_WEEK_DAYS))
    )
    start = when(offering_id % 3 == 0, policy.MORNING_START).otherwise(
        policy.AFTERNOON_START
    )
    return offerings.select(
        "*", posexplode(days).alias("meeting", "day_of_week")
    ).select(
        (col("meeting").cast("bigint") * offerings.count() + col(rank)).alias(
            "session_id"
        ),
        "offering_id",
        "day_of_week",
        start.alias("start_time"),
        (start + policy.MEETING_SECONDS).alias("end_time"),
    )
