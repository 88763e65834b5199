"""Read-only data quality audits that list or count constraint violations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    when,
)

from rollbook.functions.statuses import is_completed, is_enrolled
from rollbook.model.policy import COMPLETED, HIGHEST_GRADE, LOWEST_GRADE
from rollbook.model.rules import (
    DOMAIN,
    NOT_NULL,
    PRIMARY_KEY,
    ROW,
    RULES,
    UNIQUE,
    Rule,
    get_rules,
)
from rollbook.model.tables import LOAD_SCOPE, STORED_TABLES
from rollbook.operators.constraints import (
    as_records,
    key_values,
    orphans,
    row_faults,
    rule_columns,
    shared_keys,
)
from rollbook.operators.frames import union_all
from rollbook.plans.dumps import (
    BAD_VALUE,
    UNREADABLE,
    count_load_errors,
    parse_records,
    filter_well_typed,
)
from rollbook.sources.registry import Registry, Source, open_registry
from rollbook.sources.scratch import materialize

_LINEAGE_COLUMNS = ["row_id", "load_id", "table_name"]


def validate_load(spark: SparkSession, source: Source) -> DataFrame:
    """Count violations per load and rule, and flag whether each load is accepted.

    Every load gets one row per rule, including zero counts, plus one for unreadable records and
    one for records with invalid values. A load is accepted only if all of its counts are zero.
    """
    db = open_registry(spark, source)
    error_counts = (
        count_load_errors(
            materialize(parse_records(db.load_rows).drop("omitted", "bad", "payload"))
        )
        .groupBy("load_id")
        .agg(map_from_entries(collect_list(struct("reason", "count"))).alias("found"))
    )
    checks = [
        (rule.name, rule.table, rule.kind, ",".join(rule.columns)) for rule in RULES
    ]
    checks += [
        (error_type, "*", error_type, "*") for error_type in (UNREADABLE, BAD_VALUE)
    ]
    checks_sql = f"array({', '.join(f'struct{check}' for check in checks)})"
    return (
        db.load_rows.select("load_id")
        .distinct()
        .join(error_counts, "load_id", "left")
        .selectExpr(
            "*", f"inline({checks_sql}) AS (reason, table_name, kind, rule_columns)"
        )
        .selectExpr(
            "load_id",
            "table_name",
            "kind",
            "rule_columns",
            "coalesce(found[reason], 0) AS violations",
            "found IS NULL AS accepted",
        )
    )


def audit_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """List NOT NULL violations in the dumps, distinguishing omitted fields from explicit nulls."""
    rules = get_rules(NOT_NULL)
    records = _typed_records(open_registry(spark, source), rules)
    return (
        row_faults(records, rules, [*_LINEAGE_COLUMNS, "omitted"])
        .withColumn("column_name", rule_columns())
        .selectExpr(
            "*",
            "IF(array_contains(omitted, column_name), 'omitted', 'null') AS problem",
        )
        .drop("rule", "omitted")
    )


def audit_primary_key(spark: SparkSession, source: Source) -> DataFrame:
    """List dump records whose primary key is null or duplicated within their load."""
    rules = get_rules(PRIMARY_KEY)
    records = _typed_records(open_registry(spark, source), rules)
    duplicates = shared_keys(
        records, rules, _LINEAGE_COLUMNS, LOAD_SCOPE, by="row_id"
    ).selectExpr(
        *_LINEAGE_COLUMNS,
        "'repeated_key' AS problem",
        "copies",
        "first AS first_row_id",
    )
    null_keys = row_faults(records, rules, _LINEAGE_COLUMNS).selectExpr(
        *_LINEAGE_COLUMNS, "'null_key' AS problem"
    )
    return union_all([duplicates, null_keys])


def audit_unique(spark: SparkSession, source: Source) -> DataFrame:
    """List key values that violate a unique constraint, in the stored tables and in each dump."""
    db = open_registry(spark, source)
    rules = get_rules(UNIQUE)
    stored = as_records({rule.table: db[rule.table] for rule in rules})
    sources = [
        stored.withColumn("source", lit("stored")),
        _typed_records(db, rules).withColumn("source", col("load_id").cast("string")),
    ]
    return (
        union_all(
            key_values(records, rules, ["source", "table_name"]) for records in sources
        )
        .groupBy("source", "table_name", "rule", "key_value")
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("rule")
    )


def audit_domain(spark: SparkSession, source: Source) -> DataFrame:
    """List stored values outside their allowed range or set. Nulls are ignored."""
    db = open_registry(spark, source)
    return union_all(
        _failing_rows(
            db, rule, f"'{column}' AS column_name", f"string({column}) AS bad_value"
        )
        for rule in get_rules(DOMAIN)
        for column in rule.columns
    )


def audit_row_rules(spark: SparkSession, source: Source) -> DataFrame:
    """List stored rows whose dates or times are out of order, or where a course requires itself."""
    db = open_registry(spark, source)
    return union_all(
        _failing_rows(
            db,
            rule,
            f"string({rule.columns[0]}) AS left_value",
            f"string({rule.columns[1]}) AS right_value",
        )
        for rule in get_rules(ROW)
    )


def audit_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """List stored rows whose foreign key has no match in the parent table. Nulls are ignored."""
    db = open_registry(spark, source)
    records = as_records({name: db[name] for name in STORED_TABLES})
    id_columns = ["table_name", "record_key"]
    return orphans(records, RULES, id_columns).select(
        *id_columns,
        rule_columns().alias("column_name"),
        col("parent_id").alias("missing_id"),
    )


def grade_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """List enrollment anomalies that are not constraint violations but need follow-up.

    Flags out-of-range, missing and unexpected grades. An enrollment is flagged ``left_open`` if it
    is still ``enrolled`` in a term that ended before the latest term started.
    """
    db = open_registry(spark, source)
    grade = col("final_grade")
    latest_start = db.terms.agg(F.max("start_date")).scalar()
    term_flags = db.terms.select(
        "term_id", (col("end_date") < latest_start).alias("is_over")
    )
    checks = {
        "out_of_range": ~grade.between(LOWEST_GRADE, HIGHEST_GRADE),
        "missing_grade": is_completed() & grade.isNull(),
        "stray_grade": ~col("status").eqNullSafe(COMPLETED) & grade.isNotNull(),
        "left_open": is_enrolled() & col("is_over"),
    }
    anomalies = array(*(when(condition, name) for name, condition in checks.items()))
    return (
        db.enrollments.join(db.offerings, "offering_id", "left")
        .join(term_flags, "term_id", "left")
        .select(
            "enrollment_id",
            explode(anomalies).alias("problem"),
            "term_id",
            "instructor_id",
        )
        .filter(isnotnull("problem"))
    )


def _typed_records(db: Registry, rules: list[Rule]) -> DataFrame:
    """Return well-typed dump records, limited to the tables and columns referenced by `rules`."""
    columns = sorted({column for rule in rules for column in rule.columns})
    records = parse_records(db.load_rows, sorted({rule.table for rule in rules}))
    return filter_well_typed(
        materialize(records.select(*_LINEAGE_COLUMNS, *columns, "omitted", "fault"))
    )


def _failing_rows(db: Registry, rule: Rule, *detail_exprs: str) -> DataFrame:
    id_column = STORED_TABLES[rule.table].id_column
    return (
        db[rule.table]
        .filter(f"NOT ({rule.check})")
        .selectExpr(
            f"'{rule.table}' AS table_name", f"{id_column} AS record_id", *detail_exprs
        )
    )
