"""Merge colleges' full registries into the central registry."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from rollbook.model.policy import INTAKE_TIME
from rollbook.model.rules import FOREIGN_KEY, UNIQUE, get_rules
from rollbook.model.tables import RECORD_COLUMNS, STORED_TABLES
from rollbook.operators.frames import union_all
from rollbook.operators.merge import INSERTED, get_rows_to_insert
from rollbook.operators.numbering import number_rows
from rollbook.plans.dumps import count_load_errors, parse_records, with_load_time
from rollbook.plans.editing import Edit
from rollbook.sources.registry import Registry, Source
from rollbook.sources.scratch import materialize

MATCHED = "matched"

_EDGE_TABLE = STORED_TABLES["course_prerequisites"]
_ENTITY_TABLES = [table for table in STORED_TABLES.values() if table is not _EDGE_TABLE]
# Students, instructors, courses and terms are matched on their single unique string column.
_NATURAL_KEYS = {
    rule.table: rule.columns[0] for rule in get_rules(UNIQUE) if len(rule.columns) == 1
}
_ID_COLUMNS = [column for column in RECORD_COLUMNS if column.endswith("_id")]


def merge_colleges(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    load_time: datetime = INTAKE_TIME,
) -> DataFrame:
    """Merge every valid dump into the registry, assigning new ids and remapping foreign keys.

    People match by email, courses by code, terms by name and prerequisites by their two courses. An
    existing row takes precedence, followed by the earliest incoming record. Everything else is
    inserted. Invalid dumps are listed in ``refused_loads``, and ``merged_ids`` maps each load's ids
    to the central ones. A rerun in the same directory skips loads that are already merged. Returns
    ``merged_records``: each record with its outcome (``matched`` or ``inserted``) and central ids.

    Raises:
        IntegrityError: If an inserted row would violate a rule. Nothing is published in that case.
    """
    edit = Edit(spark, source, output_dir)
    db = edit.db
    pending_rows = edit.unlogged(db.load_rows, "load_id", "merged_records")
    parsed = with_load_time(parse_records(pending_rows), load_time)
    records = materialize(parsed.drop("omitted", "bad", "payload"))
    error_counts = materialize(count_load_errors(records))
    accepted = materialize(
        records.join(error_counts.select("load_id"), "load_id", "left_anti")
    )

    id_map = materialize(_build_id_mapping(db, accepted))
    entity_ids = id_map.select("row_id", "table_name", "merged_id", "outcome")
    entities = (
        _remap_foreign_keys(accepted, table.name, id_map)
        .join(
            entity_ids.filter(col("table_name") == table.name).drop("table_name"),
            "row_id",
        )
        .withColumn(table.id_column, col("merged_id"))
        for table in _ENTITY_TABLES
    )
    edges = _with_edge_outcomes(
        db, _remap_foreign_keys(accepted, _EDGE_TABLE.name, id_map)
    )
    merged = materialize(union_all([*entities, edges]))
    inserted = merged.filter(col("outcome") == INSERTED)
    log_cols = [
        "row_id",
        "load_id",
        "table_name AS target_table",
        "outcome",
        *_ID_COLUMNS,
    ]
    release = edit.publish(
        append={
            name: inserted.filter(col("table_name") == name) for name in STORED_TABLES
        },
        logs={
            "merged_ids": id_map.drop("outcome"),
            "merged_records": merged.selectExpr(*log_cols),
        },
        reports={"refused_loads": error_counts},
        check=True,
    )
    return release["merged_records"]


def _build_id_mapping(db: Registry, records: DataFrame) -> DataFrame:
    """Map each entity record's ``local_id`` to its ``merged_id`` and merge ``outcome``."""
    id_exprs = (
        when(col("table_name") == t.name, col(t.id_column)) for t in _ENTITY_TABLES
    )
    entities = records.filter(col("table_name") != _EDGE_TABLE.name).select(
        "row_id",
        "load_id",
        "table_name",
        coalesce(*id_exprs).alias("local_id"),
        coalesce(*_NATURAL_KEYS.values()).alias("known_as"),
    )
    # Most records have no natural key, so they skip matching and only need a new id.
    has_natural_key = col("table_name").isin(list(_NATURAL_KEYS))
    match_key = ["table_name", "known_as"]
    existing_keys = union_all(
        db[name]
        .select(lit(name), column, STORED_TABLES[name].id_column)
        .toDF(*match_key, "id")
        for name, column in _NATURAL_KEYS.items()
    )
    canonical = materialize(
        union_all([entities.filter(has_natural_key), existing_keys])
        .groupBy(match_key)
        .agg(F.min("id").alias("merged_id"), F.min("row_id").alias("first_row"))
        .dropna(subset="first_row")
    )
    max_ids = union_all(
        db[t.name].selectExpr(
            f"'{t.name}' AS table_name", f"ifnull(max({t.id_column}), 0) AS top"
        )
        for t in _ENTITY_TABLES
    )
    unkeyed = entities.filter(~has_natural_key).withColumnRenamed("row_id", "first_row")
    to_insert = union_all([canonical.filter(isnull("merged_id")), unkeyed])
    new_rows = number_rows(to_insert, ["table_name", "first_row"], "number")
    starts = new_rows.groupBy("table_name").agg(F.min("number").alias("start"))
    id_offsets = starts.join(max_ids, "table_name").selectExpr(
        "table_name", "top + 1 - start"
    )
    offset_expr = lit(None).cast("bigint")
    for name, offset in id_offsets.collect():
        offset_expr = when(col("table_name") == name, offset).otherwise(offset_expr)
    new_rows = new_rows.withColumn("merged_id", col("number") + offset_expr)
    canonical = union_all(
        [
            canonical.dropna(subset="merged_id").drop("first_row"),
            new_rows.filter(has_natural_key).select(
                *match_key, "merged_id", "first_row"
            ),
        ]
    )
    mappings = [
        entities.filter(has_natural_key).join(canonical, match_key),
        new_rows.filter(~has_natural_key).withColumn("row_id", col("first_row")),
    ]
    outcome = when(col("row_id") == col("first_row"), INSERTED).otherwise(MATCHED)
    return union_all(mappings).select(
        "row_id",
        "load_id",
        "table_name",
        "local_id",
        "merged_id",
        outcome.alias("outcome"),
    )


def _remap_foreign_keys(records: DataFrame, table: str, ids: DataFrame) -> DataFrame:
    """Return one table's records with each foreign key replaced by its parent's merged id."""
    columns = ["row_id", "load_id", "table_name", *STORED_TABLES[table].columns]
    rows = records.filter(col("table_name") == table)
    for rule in get_rules(FOREIGN_KEY):
        if rule.table == table:
            [column] = rule.columns
            parents = ids.filter(col("table_name") == rule.parent)
            parents = parents.selectExpr(
                "load_id", f"local_id AS {column}", "merged_id AS parent"
            )
            rows = rows.join(parents, ["load_id", column], "left")
            rows = rows.withColumn(column, col("parent")).drop("parent")
    return rows.select(columns)


def _with_edge_outcomes(db: Registry, edges: DataFrame) -> DataFrame:
    key = list(_EDGE_TABLE.columns)
    new_edges = get_rows_to_insert(
        db.prerequisites, edges.select("row_id", *key), key, ["row_id"]
    )
    outcomes = new_edges.select("row_id", lit(INSERTED).alias("outcome"))
    return edges.join(outcomes, "row_id", "left").fillna({"outcome": MATCHED})
