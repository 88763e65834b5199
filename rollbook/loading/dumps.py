"""Load colleges' dumps: schema conformance, all-or-nothing refreshes and partial loads."""

from datetime import UTC, datetime
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
)

from rollbook.model.rules import FOREIGN_KEY, RULES, Rule, dependency_depth, get_rules
from rollbook.model.tables import LOAD_SCOPE, STORED_TABLES
from rollbook.operators.constraints import orphans, row_faults, shared_keys
from rollbook.operators.frames import union_all
from rollbook.plans.dumps import (
    UNREADABLE,
    find_load_errors,
    parse_records,
    split_tables,
    filter_well_typed,
    with_load_time,
)
from rollbook.reports.publishing import build_all_reports
from rollbook.sources.registry import Registry, Source, open_registries
from rollbook.sources.releases import Layout, Release, latest_release
from rollbook.sources.scratch import materialize

_RECORD_KEY = [*LOAD_SCOPE, "row_id"]


def conform_load(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Cast raw records to the declared types and return the outcome for each field.

    Well-typed records are published as eight tables without integrity checks; the others go to
    ``quarantine`` with their payload. A field's outcome is ``ok``, ``null``, ``omitted`` or
    ``bad``. An unreadable record produces a single row with the column name ``*``.
    """
    records = materialize(parse_records(open_registries(spark, source).load_rows))
    quarantine = records.filter(isnotnull("fault")).selectExpr(
        "row_id",
        "load_id",
        "table_name AS target_table",
        "payload",
        "fault AS reason",
        "bad",
    )
    latest_release(spark, output_dir).publish(
        {**split_tables(filter_well_typed(records)), "quarantine": quarantine}
    )
    table_cases = " ".join(
        f"WHEN table_name = '{table.name}' THEN array({', '.join(map(_field_struct_sql, table.columns))})"
        for table in STORED_TABLES.values()
    )
    error_struct = f"struct('*' AS column_name, '{UNREADABLE}' AS outcome, string(NULL) AS typed_value)"
    return records.selectExpr(
        "row_id",
        "table_name AS target_table",
        f"inline_outer(CASE WHEN fault = '{UNREADABLE}' THEN array({error_struct}) {table_cases} END)",
    )


def _field_struct_sql(column: str) -> str:
    outcome = (
        f"CASE WHEN {column} IS NOT NULL THEN 'ok' WHEN array_contains(bad, '{column}') THEN 'bad' "
        f"WHEN array_contains(omitted, '{column}') THEN 'omitted' ELSE 'null' END"
    )
    value = f"string({column})"
    return f"struct('{column}' AS column_name, {outcome} AS outcome, {value} AS typed_value)"


def full_refresh(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Overwrite the eight tables from the dumps, accepting or rejecting each dump as a whole.

    Any unreadable record, invalid value or rule violation rejects its load; the offending rows go
    to ``refused_rows`` with their reasons. An omitted ``created_at`` is set to `load_time`, which
    defaults to the current UTC time. Returns the accepted flag and the input and output row counts
    per load and table.
    """
    db = open_registries(spark, source)
    release = _stage_refresh(db, latest_release(spark, output_dir), load_time).commit()
    audit_rows = union_all(
        [
            db.load_rows.selectExpr("load_id", "target_table AS offered_to"),
            release["refused_rows"].select("load_id", "reasons"),
            *(
                release[t].selectExpr("load_id", f"'{t}' AS written_to")
                for t in STORED_TABLES
            ),
        ]
    )
    table_stats = (
        struct(
            lit(name).alias("table_name"),
            (count("reasons") == 0).alias("accepted"),
            count_if(col("offered_to") == name).alias("rows_offered"),
            count_if(col("written_to") == name).alias("rows_written"),
        )
        for name in STORED_TABLES
    )
    load_stats = audit_rows.groupBy("load_id").agg(array(*table_stats).alias("tallies"))
    return load_stats.select("load_id", inline("tallies"))


def refresh_and_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Create the tables, load every valid dump and run the six reports for each, in one release.

    Each load is a separate registry with its own latest term, but the six queries cover all loads
    at once rather than sequentially. Returns the enrollment ranking of every accepted load.
    """
    db = open_registries(spark, source)
    draft = _stage_refresh(db, latest_release(spark, output_dir), load_time)
    staged_db = Registry(
        {name: draft[name] for name in STORED_TABLES}, scope=LOAD_SCOPE
    )
    reports = build_all_reports(spark, staged_db, term_id=None)
    release = draft.publish(reports, layout=Layout(partition_by=LOAD_SCOPE))
    return release["enrollment_ranking"]


def _stage_refresh(
    db: Registry, base_release: Release, load_time: datetime | None
) -> Release:
    """Stage accepted loads' tables and rejected loads' errors, not yet visible to readers."""
    load_time = load_time or datetime.now(UTC)
    records = materialize(with_load_time(parse_records(db.load_rows), load_time))
    errors = materialize(
        find_load_errors(records)
        .groupBy(_RECORD_KEY)
        .agg(sort_array(collect_set("reason")).alias("reasons"))
    )
    rejected_loads = materialize(errors.select("load_id").distinct())
    accepted = records.join(rejected_loads, "load_id", "left_anti")
    return base_release.draft(
        {
            **split_tables(accepted),
            "refused_rows": db.load_rows.join(errors, _RECORD_KEY),
        },
        notes={"load_time": load_time.isoformat()},
    )


def salvage_load(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load the valid rows of each dump, rejecting invalid rows and cascading to their dependents.

    The rejection reason is the first that applies of ``unreadable``, ``bad_value``,
    ``broken_rule``, ``repeated_key`` (duplicates an earlier row's key) and ``orphan`` (its parent
    is missing or was rejected). The remaining rows satisfy every rule and are published as eight
    tables; rejected rows go to ``quarantine`` with their payload. Returns the rejected rows.
    """
    db = open_registries(spark, source)
    records = materialize(parse_records(db.load_rows))
    well_typed = filter_well_typed(records)

    def mark_rejected(rows: DataFrame, reason: str) -> DataFrame:
        return materialize(
            rows.select("row_id", lit(reason).alias("reason")).distinct()
        )

    def exclude_rows(rejections: list[DataFrame]) -> DataFrame:
        return well_typed.join(union_all(rejections), "row_id", "left_anti")

    rejected = [
        mark_rejected(row_faults(well_typed, RULES, _RECORD_KEY), "broken_rule")
    ]
    duplicates = shared_keys(
        exclude_rows(rejected), RULES, _RECORD_KEY, LOAD_SCOPE, by="row_id"
    )
    rejected.append(mark_rejected(duplicates.filter("row_id > first"), "repeated_key"))
    for foreign_keys in _foreign_key_batches():
        orphaned = orphans(
            exclude_rows(rejected), foreign_keys, _RECORD_KEY, LOAD_SCOPE
        )
        rejected.append(mark_rejected(orphaned, "orphan"))

    parse_errors = records.filter(isnotnull("fault")).selectExpr(
        "row_id", "fault AS reason"
    )
    quarantine = db.load_rows.join(union_all([parse_errors, *rejected]), "row_id")
    release = latest_release(spark, output_dir).publish(
        {**split_tables(exclude_rows(rejected)), "quarantine": quarantine}
    )
    return release["quarantine"].drop("payload")


def _foreign_key_batches() -> list[list[Rule]]:
    """Group foreign keys by dependency depth, so parents are validated before their children."""

    def get_depth(rule: Rule) -> int:
        return dependency_depth(rule.table)

    return [
        list(batch)
        for _, batch in groupby(
            sorted(get_rules(FOREIGN_KEY), key=get_depth), get_depth
        )
    ]
