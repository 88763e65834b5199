"""Validate declared rules against *records*: rows from any stored table in one wide DataFrame.

A record has a ``table_name`` and every column in `RECORD_COLUMNS`, with nulls for columns its table
lacks. With this layout, row-level rules need one scan, key checks one aggregation and foreign keys
one join, regardless of the number of rules. Results identify a ``rule`` by its index in `RULES`.

`carry` lists the record columns to pass through to the results. It must include `scope`: the
columns that identify independent sets of tables. Keys are only compared within a scope.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, isnotnull, lit, struct, xxhash64

from rollbook.model.rules import (
    DOMAIN,
    FOREIGN_KEY,
    NOT_NULL,
    PRIMARY_KEY,
    ROW,
    RULES,
    UNIQUE,
    Rule,
    get_rules,
)
from rollbook.model.tables import RECORD_COLUMNS, STORED_TABLES
from rollbook.operators.frames import union_all
from rollbook.operators.skew import join_aggregates, filter_by_ids
from rollbook.session import run_concurrently
from rollbook.sources.scratch import discard, materialize, materialized


class IntegrityError(ValueError):
    """Raised when tables about to be published violate declared rules."""


def record_key(table_name: str) -> Column:
    """Return the table's primary key values as a comma-separated string column."""
    primary_key = next(
        rule for rule in get_rules(PRIMARY_KEY) if rule.table == table_name
    )
    return expr(_concat_key_sql(primary_key))


def as_records(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union stored tables into records identified by ``table_name`` and ``record_key``."""
    return union_all(
        df.withColumn("record_key", record_key(name)).selectExpr(
            f"'{name}' AS table_name",
            "record_key",
            *(
                (
                    column
                    if column in STORED_TABLES[name].columns
                    else f"CAST(NULL AS {sql_type}) AS {column}"
                )
                for column, sql_type in RECORD_COLUMNS.items()
            ),
        )
        for name, df in tables.items()
    )


def rule_name() -> Column:
    """Map the index in the ``rule`` column to the rule's name."""
    return _rule_label(rule.name for rule in RULES)


def rule_columns() -> Column:
    """Map the index in the ``rule`` column to the rule's comma-separated column names."""
    return _rule_label(",".join(rule.columns) for rule in RULES)


def row_faults(
    records: DataFrame, rules: Iterable[Rule], carry: Sequence[str]
) -> DataFrame:
    """Return one row per record and violated row-level rule (not-null or check constraint)."""
    conditions = {}
    for rule in rules:
        if rule.kind in (NOT_NULL, PRIMARY_KEY):
            conditions[rule] = " OR ".join(
                f"{column} IS NULL" for column in rule.columns
            )
        elif rule.check:
            conditions[rule] = f"NOT ({rule.check})"
    return (
        _evaluate_rules(records, conditions, "broken", carry)
        .filter("broken")
        .drop("broken")
    )


def key_values(
    records: DataFrame, rules: Iterable[Rule], carry: Sequence[str]
) -> DataFrame:
    """Return a ``key_value`` string per record and primary or unique key that has no nulls."""
    keys = {
        rule: _concat_key_sql(rule)
        for rule in rules
        if rule.kind in (PRIMARY_KEY, UNIQUE)
    }
    return _evaluate_rules(records, keys, "key_value", carry)


def shared_keys(
    records: DataFrame,
    rules: Iterable[Rule],
    carry: Sequence[str],
    scope: Sequence[str],
    by: str,
) -> DataFrame:
    """Return one row per record and duplicate key.

    ``copies`` is the number of records with that key, and ``first`` is their minimum `by` value.

    The full key set is only shuffled as hashes. Keys with duplicate hashes are then compared
    by value.
    """
    key_cols = [*scope, "rule", "key_value"]
    hashed = key_values(records, rules, carry).withColumn("_hash", xxhash64(*key_cols))
    duplicate_hashes = materialize(
        hashed.groupBy("_hash").count().filter("count > 1").drop("count")
    )
    candidates = materialize(
        hashed.join(duplicate_hashes, "_hash", "left_semi").drop("_hash")
    )
    discard(duplicate_hashes)
    duplicates = (
        candidates.groupBy(key_cols)
        .agg(F.count("*").alias("copies"), F.min(by).alias("first"))
        .filter(col("copies") > 1)
    )
    return join_aggregates(candidates, duplicates, key_cols)


def orphans(
    records: DataFrame,
    rules: Iterable[Rule],
    carry: Sequence[str],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return one row per record and foreign key whose non-null ``parent_id`` matches no parent.

    Missing ids are computed from the id columns first, so only those are joined to the records.
    """
    foreign_keys = [rule for rule in rules if rule.kind == FOREIGN_KEY]
    parents = sorted({rule.parent for rule in foreign_keys})

    def build_ref_sql(parent: str, column: str) -> str:
        return f"struct({parents.index(parent)} AS parent, {column} AS parent_id)"

    ref_exprs = {
        rule: build_ref_sql(rule.parent, rule.columns[0]) for rule in foreign_keys
    }
    refs = (
        _evaluate_rules(records, ref_exprs, "wanted", carry)
        .select(*carry, "rule", "wanted.*")
        .filter(isnotnull("parent_id"))
    )
    id_sql = _case_by_table_sql(
        {name: build_ref_sql(name, STORED_TABLES[name].id_column) for name in parents}
    )
    parent_ids = (
        records.filter(col("table_name").isin(parents))
        .selectExpr(*scope, f"{id_sql} AS own")
        .select(*scope, "own.*")
    )
    keys = parent_ids.columns
    all_ids = refs.selectExpr(*keys, "false AS found").union(
        parent_ids.selectExpr(*keys, "true")
    )
    missing_ids = (
        all_ids.groupBy(keys).agg(bool_or("found").alias("found")).filter("NOT found")
    )
    return filter_by_ids(refs, materialize(missing_ids.select(keys))).drop("parent")


def find_violations(
    records: DataFrame, rules: Sequence[Rule], id_column: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per record and violated rule, including every record with a duplicate key."""
    carry = [*scope, id_column]
    checks = {
        (NOT_NULL, PRIMARY_KEY, DOMAIN, ROW): partial(
            row_faults, records, rules, carry
        ),
        (PRIMARY_KEY, UNIQUE): partial(
            shared_keys, records, rules, carry, scope, by=id_column
        ),
        (FOREIGN_KEY,): partial(orphans, records, rules, carry, scope),
    }
    rule_kinds = {rule.kind for rule in rules}
    required_checks = [
        check for kinds, check in checks.items() if rule_kinds.intersection(kinds)
    ]
    results = run_concurrently(records.sparkSession, required_checks)
    return union_all(df.select(*carry, "rule") for df in results)


def count_violations(
    records: DataFrame, rules: Sequence[Rule], scope: Sequence[str] = ()
) -> DataFrame:
    """Return the ``count`` of violations per scope and rule.

    Unlike `find_violations`, this does not join duplicate keys back to their records.
    """
    key_counts = (
        key_values(records, rules, scope).groupBy(*scope, "rule", "key_value").count()
    )
    per_record = row_faults(records, rules, scope).unionByName(
        orphans(records, rules, scope, scope).drop("parent_id")
    )
    counts = union_all(
        [key_counts.filter("count > 1"), per_record.withColumn("count", lit(1))]
    )
    return counts.groupBy(*scope, "rule").agg(F.sum("count").alias("count"))


def enforce_rules(tables: Mapping[str, DataFrame], on: Collection[str]) -> None:
    """Validate the tables named in `on`, using the other `tables` as foreign key parents.

    Raises:
        IntegrityError: If any rule is violated. The message lists the row count per rule.
    """
    rules = [rule for rule in RULES if rule.table in on]
    _raise_on_violations(count_violations(as_records(tables), rules))


def filter_relevant_rows(
    stored: Mapping[str, DataFrame],
    added: Mapping[str, DataFrame],
    rules: Sequence[Rule],
) -> dict[str, DataFrame]:
    """Prune `stored` rows that are not needed to validate the `added` rows against `rules`.

    A stored row is relevant if it shares a key with an added row or is its parent, so its ids must
    fall within the range of the added ids. New ids follow the stored ones, so few rows remain.
    A table with a string key is not filtered if it gains a row. Other tables that gain rows are
    scanned once and their remaining rows are materialized. The caller must `discard` them.
    """
    id_cols = [column for column in RECORD_COLUMNS if column.endswith("_id")]
    range_aggs = (
        struct(F.min(column), F.max(column)).alias(column) for column in id_cols
    )
    predicates = dict.fromkeys(stored, lit(False))
    id_bounds = as_records(added).groupBy("table_name").agg(*range_aggs).collect()
    for bounds in id_bounds:
        for rule in (rule for rule in rules if rule.table == bounds.table_name):
            if rule.kind == FOREIGN_KEY:
                parent_id = col(STORED_TABLES[rule.parent].id_column)
                predicates[rule.parent] |= parent_id.between(*bounds[rule.columns[0]])
            elif rule.kind in (PRIMARY_KEY, UNIQUE):
                in_range = (
                    col(c).between(*bounds[c]) for c in rule.columns if c in id_cols
                )
                predicates[rule.table] |= reduce(and_, in_range, lit(True))
    pruned = {name: df.filter(predicates[name]) for name, df in stored.items()}
    unfiltered = {
        rule.table
        for rule in get_rules(UNIQUE)
        if set(rule.columns).isdisjoint(id_cols)
    }
    to_materialize = {bounds.table_name for bounds in id_bounds} - unfiltered
    return {
        name: materialize(df) if name in to_materialize else df
        for name, df in pruned.items()
    }


def refuse_new_violations(
    before: Mapping[str, DataFrame],
    after: Mapping[str, DataFrame],
    rules: Sequence[Rule],
) -> None:
    """Check that `after` has no violations of `rules` beyond those already in `before`.

    All rules are checked on `after`. Only those that fail are also checked on `before`.

    Raises:
        IntegrityError: If there are new violations. The message lists their row count per rule.
    """
    new_violations = _find_new_violations(before, after, rules)
    try:
        _raise_on_violations(new_violations.groupBy("rule").count())
    finally:
        discard(new_violations)


@materialized
def _find_new_violations(
    before: Mapping[str, DataFrame],
    after: Mapping[str, DataFrame],
    rules: Sequence[Rule],
) -> DataFrame:
    """Return each ``rule`` and ``record_key`` with more violations in `after` than in `before`."""
    current = materialize(find_violations(as_records(after), rules, "record_key"))
    failed_rules = [
        RULES[index] for (index,) in sorted(current.select("rule").distinct().collect())
    ]
    if not failed_rules:
        return current
    previous = find_violations(as_records(before), failed_rules, "record_key")
    deltas = current.withColumn("sign", lit(1)).union(
        previous.withColumn("sign", lit(-1))
    )
    return (
        deltas.groupBy(current.columns)
        .agg(F.sum("sign").alias("new"))
        .filter("new > 0")
        .drop("new")
    )


def _raise_on_violations(violation_counts: DataFrame) -> None:
    if counts := violation_counts.select(rule_name(), "count").collect():
        raise IntegrityError(
            ", ".join(f"{rule}: {count}" for rule, count in sorted(counts))
        )


def _evaluate_rules(
    records: DataFrame,
    expressions: Mapping[Rule, str],
    output_col: str,
    carry: Sequence[str],
) -> DataFrame:
    """Evaluate `expressions` as `output_col`, one row per record and applicable rule.

    Null results are dropped.
    """
    per_table: dict[str, list[str]] = {}
    for rule, expression in expressions.items():
        struct_sql = (
            f"struct({RULES.index(rule)} AS rule, {expression} AS {output_col})"
        )
        per_table.setdefault(rule.table, []).append(struct_sql)
    case_sql = _case_by_table_sql(
        {table: f"array({', '.join(structs)})" for table, structs in per_table.items()}
    )
    return (
        records.filter(col("table_name").isin(list(per_table)))
        .selectExpr(*carry, f"inline_outer({case_sql})")
        .filter(col(output_col).isNotNull())
    )


def _case_by_table_sql(expressions: Mapping[str, str]) -> str:
    branches = " ".join(
        f"WHEN '{table}' THEN {value}" for table, value in expressions.items()
    )
    return f"CASE table_name {branches} END"


def _concat_key_sql(rule: Rule) -> str:
    return " || ',' || ".join(f"CAST({column} AS string)" for column in rule.columns)


def _rule_label(labels: Iterable[str]) -> Column:
    return expr(f"array({', '.join(map(repr, labels))})[rule]")
