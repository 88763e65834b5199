"""Parse colleges' raw JSON dumps into typed records and find the errors that reject a load."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from rollbook.functions.parsing import TIME_OF_DAY, parse_json_map, strict_cast
from rollbook.model.rules import DOMAIN, NOT_NULL, ROW, RULES, get_rules
from rollbook.model.tables import (
    LOAD_SCOPE,
    RECORD_COLUMNS,
    STORED_TABLES,
    TIME_OF_DAY_COLUMNS,
    Table,
)
from rollbook.operators.constraints import rule_name, count_violations, find_violations
from rollbook.sources.scratch import materialize

UNREADABLE = "unreadable"
BAD_VALUE = "bad_value"

# SQL predicate templates for one column of a record being parsed; {0} is the column name.
_IS_OMITTED = "NOT map_contains_key(members, '{0}')"
_IS_BAD = "({0} IS NULL AND {0}_text IS NOT NULL)"


def parse_records(
    load_rows: DataFrame, table_names: Collection[str] | None = None
) -> DataFrame:
    """Parse each raw row as a record of its ``table_name``, optionally only for `table_names`.

    Each record has ``row_id``, ``load_id``, a typed value for every column of those tables, and:

    - ``omitted``: the columns of its table that are missing from the payload;
    - ``bad``: the columns whose value can't be cast to the declared type;
    - ``fault``: ``unreadable``, ``bad_value``, or null if the record parsed successfully;
    - ``payload``: the raw text, kept only when ``fault`` is set.

    Parsing is the expensive step of every load job, so callers materialize the result once.
    """
    raw_df = load_rows.withColumnRenamed("target_table", "table_name")
    if table_names is not None:
        raw_df = raw_df.filter(col("table_name").isin(list(table_names)))
    tables = [STORED_TABLES[name] for name in table_names or STORED_TABLES]
    columns = list(
        dict.fromkeys(column for table in tables for column in table.columns)
    )
    is_stored = col("table_name").isin(list(STORED_TABLES))
    text_df = (
        _repartition_for_parsing(raw_df)
        .withColumn("members", when(is_stored, parse_json_map(col("payload"))))
        .selectExpr(
            *raw_df.columns,
            *(_member_text_sql(tables, column) for column in columns),
            _matching_columns_sql(tables, _IS_OMITTED) + " AS omitted",
            "members IS NULL AS is_unreadable",
        )
    )
    any_bad_sql = " OR ".join(map(_IS_BAD.format, columns))
    fault_sql = f"CASE WHEN is_unreadable THEN '{UNREADABLE}' WHEN {any_bad_sql} THEN '{BAD_VALUE}' END"
    return text_df.select("*", *map(_cast_column, columns)).selectExpr(
        "row_id",
        "load_id",
        "table_name",
        *columns,
        "omitted",
        _matching_columns_sql(tables, _IS_BAD) + " AS bad",
        f"{fault_sql} AS fault",
        f"CASE WHEN is_unreadable OR {any_bad_sql} THEN payload END AS payload",
    )


def filter_well_typed(records: DataFrame) -> DataFrame:
    """Return the records with no parse or cast errors."""
    return records.filter(isnull("fault"))


def extract_table_rows(
    load_rows: DataFrame, table_name: str, load_time: datetime | None = None
) -> DataFrame:
    """Return one table's typed records: ``row_id``, ``load_id``, its columns and ``omitted``."""
    records = parse_records(load_rows, [table_name])
    if load_time:
        records = with_load_time(records, load_time)
    columns = ["row_id", "load_id", *STORED_TABLES[table_name].columns, "omitted"]
    return filter_well_typed(materialize(records.select(*columns, "fault"))).select(
        columns
    )


def meets_row_rules(table_name: str) -> Column:
    """Return a predicate for rows that satisfy the table's not-null and check constraints."""
    predicates = [
        (
            f"({rule.check}) IS NOT FALSE"
            if rule.check
            else f"{rule.columns[0]} IS NOT NULL"
        )
        for rule in get_rules(NOT_NULL, DOMAIN, ROW)
        if rule.table == table_name
    ]
    return expr(" AND ".join(predicates))


def find_load_errors(records: DataFrame) -> DataFrame:
    """Return one row per ``load_id``, ``row_id`` and ``reason`` (parse error or violated rule)."""
    parse_errors = records.filter(isnotnull("fault")).selectExpr(
        "load_id", "row_id", "fault AS reason"
    )
    violations = find_violations(
        filter_well_typed(records), RULES, "row_id", LOAD_SCOPE
    )
    return parse_errors.unionByName(
        violations.select("load_id", "row_id", rule_name().alias("reason"))
    )


def count_load_errors(records: DataFrame) -> DataFrame:
    """Return the ``count`` of `find_load_errors` rows for each ``load_id`` and ``reason``."""
    parse_errors = records.dropna(subset="fault").groupBy(
        "load_id", col("fault").alias("reason")
    )
    violation_counts = count_violations(filter_well_typed(records), RULES, LOAD_SCOPE)
    return parse_errors.count().union(
        violation_counts.select("load_id", rule_name(), "count")
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, so that the session time zone cannot shift the value."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def with_load_time(records: DataFrame, load_time: datetime) -> DataFrame:
    """Default an omitted ``created_at`` to the load time. An explicit null stays null."""
    is_omitted = array_contains("omitted", "created_at")
    created_at = when(is_omitted, timestamp_ntz_literal(load_time)).otherwise(
        col("created_at")
    )
    return records.withColumn("created_at", created_at)


def split_tables(records: DataFrame) -> dict[str, DataFrame]:
    """Split records into the eight stored tables, each with ``load_id`` as its first column."""
    return {
        name: records.filter(col("table_name") == name).select(
            *LOAD_SCOPE, *table.columns
        )
        for name, table in STORED_TABLES.items()
    }


def _repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition so that parsing uses every core even when there are only a few input files."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, "row_id")
        if len(df.inputFiles()) < parallelism
        else df
    )


def _member_text_sql(tables: list[Table], column: str) -> str:
    table_names_sql = ", ".join(
        f"'{table.name}'" for table in tables if column in table.columns
    )
    return f"CASE WHEN table_name IN ({table_names_sql}) THEN members['{column}'] END AS {column}_text"


def _cast_column(column: str) -> Column:
    value_type = (
        TIME_OF_DAY if column in TIME_OF_DAY_COLUMNS else RECORD_COLUMNS[column]
    )
    return strict_cast(f"{column}_text", value_type).alias(column)


def _matching_columns_sql(tables: list[Table], condition: str) -> str:
    """Build SQL that lists the columns of a record's table that satisfy `condition`."""
    column_template = f"IF({condition}, array('{{0}}'), array())"
    branches = " ".join(
        f"WHEN '{table.name}' THEN concat({', '.join(map(column_template.format, table.columns))})"
        for table in tables
    )
    return f"CASE table_name {branches} END"
