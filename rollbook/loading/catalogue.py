"""Load the colleges' instructors, courses and offerings into the central registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rollbook.operators.frames import union_all
from rollbook.operators.merge import (
    KEPT,
    assign_ids,
    last_per_key,
    get_rows_to_insert,
    upsert,
)
from rollbook.plans.dumps import extract_table_rows, meets_row_rules
from rollbook.plans.editing import Edit
from rollbook.sources.registry import Source, open_registry
from rollbook.sources.releases import publish_table
from rollbook.sources.scratch import materialize


def admit_instructors(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Insert the dumps' instructors with new ids, skipping existing emails; return the new rows."""
    edit = Edit(spark, source, output_dir)
    db = edit.db
    candidates = extract_table_rows(db.load_rows, "instructors").filter(
        meets_row_rules("instructors")
    )
    new_rows = get_rows_to_insert(
        db.instructors,
        candidates.select("row_id", "full_name", "email"),
        ["email"],
        ["row_id"],
    )
    with_ids = assign_ids(new_rows, db.instructors, "instructor_id", ["row_id"])
    inserted = with_ids.select(db.instructors.columns)
    edit.publish(append={"instructors": inserted})
    return inserted


def sync_courses(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert the dumps' courses by code, and return the courses that were updated or inserted.

    The latest valid record for each code sets its title and credits. The faculties'
    ``catalogue_rows``, if present, take precedence over the colleges' ``load_rows``. Existing
    courses keep their ids and report their old values; new ones are assigned ids in code order.
    """
    edit = Edit(spark, source, output_dir)
    db = edit.db
    key = ["course_code"]
    values = ["title", "credits"]
    input_tables = (
        ["load_rows", "catalogue_rows"] if "catalogue_rows" in db else ["load_rows"]
    )
    valid_rows = union_all(
        extract_table_rows(db[name], "courses").select(
            lit(rank).alias("rank"), "row_id", *key, *values
        )
        for rank, name in enumerate(input_tables)
    ).filter(meets_row_rules("courses"))
    latest_rows = materialize(last_per_key(valid_rows, key, ["rank", "row_id"]))
    merged = upsert(db.courses, latest_rows, key, values, "course_id", insert_order=key)
    changes = merged.filter(col("outcome") != KEPT).selectExpr(
        "course_id",
        *key,
        *values,
        *(f"previous.{v} AS old_{v}" for v in values),
        "outcome",
    )
    return edit.publish({"courses": merged}, reports={"synced_courses": changes})[
        "synced_courses"
    ]


def reserve_offering_ids(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish and return a mapping from each college's offering ids to new central ids.

    New ids start after the maximum stored id. Every dump numbers its ids from 1, so they would
    collide if merged without this mapping.
    """
    db = open_registry(spark, source)
    local_ids = extract_table_rows(db.load_rows, "course_offerings").selectExpr(
        "load_id", "offering_id AS local_id"
    )
    id_map = assign_ids(
        local_ids.dropna().distinct(), db.offerings, "offering_id", local_ids.columns
    )
    return publish_table(spark, output_dir, "reserved_offering_ids", id_map)
