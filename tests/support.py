"""Test helpers for building small registry datasets and comparing results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rollbook.model.tables import GRADE_TYPE, TABLES

# Term 2 is the latest.
TERMS = [
    (1, "Autumn", "2024-09-02", "2024-12-13"),
    (2, "Spring", "2025-01-27", "2025-05-16"),
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    GRADE_TYPE: pa.decimal128(5, 2),
}
_TYPES_PARSED_FROM_TEXT = ("date", "timestamp_ntz", GRADE_TYPE)


def make_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table using the declared schema of `table_name`.

    Dates, timestamps and grades may be strings. Short rows are padded with nulls.
    """
    rows = list(rows)
    columns = {}
    for index, (column, sql_type) in enumerate(TABLES[table_name].columns.items()):
        values = [row[index] if index < len(row) else None for row in rows]
        if sql_type in _TYPES_PARSED_FROM_TEXT:
            string_values = [None if value is None else str(value) for value in values]
            columns[column] = pa.array(string_values, pa.string()).cast(
                _ARROW_TYPES[sql_type]
            )
        else:
            columns[column] = pa.array(values, _ARROW_TYPES[sql_type])
    return pa.table(columns)


def write_registry(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all declared tables to `data_dir` and return its path. Omitted tables are empty."""
    assert set(tables) <= set(TABLES)
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as plain tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in ascending order, nulls last."""
    return sorted(
        collect_rows(result), key=lambda row: [_sort_key(value) for value in row]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Float tolerance is 1e-9."""
    actual, expected = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert _schema_signature(actual) == _schema_signature(expected), (
        _schema_signature(actual),
        _schema_signature(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for got, wanted in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert got == wanted or all(map(_values_match, got, wanted)), (got, wanted)


def students(*ids: int) -> list[tuple]:
    """Build synthetic student rows with the given IDs."""
    return [
        (n, f"First{n}", f"Last{n}", f"s{n}@example.org", "2024-01-01") for n in ids
    ]


def courses(*ids: int, credits: int = 3) -> list[tuple]:
    """Build synthetic course rows with the given IDs and course codes ``C<id>``."""
    return [(n, f"C{n}", f"Course {n}", credits) for n in ids]


def add_row_ids(*rows: tuple) -> list[tuple]:
    """Prepend a sequential ID to each row, starting at 1."""
    return [(row_id, *row) for row_id, row in enumerate(rows, start=1)]


def hours_to_seconds(hours: float) -> int:
    """Convert a time of day in hours to seconds since midnight."""
    return round(hours * 3600)


def changes(*events: tuple) -> list[tuple]:
    """Build change feed rows from (offering, student, status, grade, event time) tuples.

    Each row's received time equals its event time.
    """
    return add_row_ids(*((*event, event[-1]) for event in events))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. This is the final plan if `df` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def stop(*_: object) -> None:
    """Raise InterruptedError to simulate a run being interrupted at a patched step."""
    raise InterruptedError


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, "list" if pa.types.is_list(f.type) else str(f.type))
        for f in table.schema
    ]


def _sort_key(value: object) -> tuple:
    if isinstance(value, float):
        return (0, round(value, 6))
    return (1,) if value is None or isinstance(value, list) else (0, value)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
