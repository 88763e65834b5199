"""Access to the tables that every job reads, as DataFrames with their declared schemas."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.model.tables import LOAD_SCOPE, STORED_TABLES, TABLES
from rollbook.session import apply_scale_settings
from rollbook.sources import filesystem
from rollbook.sources.csv_files import read_csv_table
from rollbook.sources.releases import Release, latest_release


def _table_property(name: str) -> property:
    return property(lambda registry: registry[name], doc=f"The ``{name}`` table.")


class Registry:
    """A catalog of stored tables and raw inputs, supplied as DataFrames or read from a directory.

    A table is resolved from `dataframes` first, then from `release`, then from ``<name>.parquet``
    or ``<name>.csv`` in the release directory.

    Attributes:
        scope: Extra columns, present in every stored table, that separate independent registries
            sharing the same tables. IDs are comparable only within a single scope value.
    """

    students = _table_property("students")
    instructors = _table_property("instructors")
    courses = _table_property("courses")
    terms = _table_property("terms")
    offerings = _table_property("course_offerings")
    sessions = _table_property("schedule_sessions")
    enrollments = _table_property("enrollments")
    prerequisites = _table_property("course_prerequisites")
    changes = _table_property("enrollment_changes")
    term_plans = _table_property("term_plans")
    delete_requests = _table_property("delete_requests")
    load_rows = _table_property("load_rows")

    def __init__(
        self,
        dataframes: Mapping[str, DataFrame] | None = None,
        release: Release | None = None,
        scope: Sequence[str] = (),
    ) -> None:
        self._given = dict(dataframes or {})
        self._opened: dict[str, DataFrame] = {}
        self.release = release
        self.scope = list(scope)

    def __contains__(self, name: str) -> bool:
        return name in self._given or bool(self._find(name))

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        if name not in self._opened:
            self._opened[name] = self._read(name, declared=not self.scope)
        return self._opened[name]

    def as_stored(self, name: str) -> DataFrame:
        """Return a table with the schema of its files rather than its declared schema."""
        return (
            self._given[name]
            if name in self._given
            else self._read(name, declared=False)
        )

    def paths(self, name: str) -> list[str]:
        """Return the paths to a table's files.

        Raises:
            FileNotFoundError: If the table is not in the registry's directory.
        """
        if paths := self._find(name):
            return paths
        location = (
            self.release.folder if self.release else "a registry without a folder"
        )
        raise FileNotFoundError(f"no table {name} in {location}")

    def with_tables(self, **overrides: DataFrame) -> Registry:
        """Return a registry in which `overrides` replace the tables of the same name."""
        return Registry(self._given | overrides, self.release, self.scope)

    def within(self, *scope_values: object) -> Registry:
        """Return the registry filtered to a single scope, such as one college's load."""
        tables = {name: self[name] for name in STORED_TABLES}
        for column, value in zip(self.scope, scope_values, strict=True):
            tables = {
                name: df.filter(col(column) == value).drop(column)
                for name, df in tables.items()
            }
        return Registry(self._given | tables, self.release)

    def create_views(self) -> None:
        """Register each available table as a temporary view of the same name."""
        for name in TABLES:
            if name in self:
                self[name].createOrReplaceTempView(name)

    def key(self, *columns: str) -> list[str]:
        """Return a join or grouping key prefixed with the scope columns to keep scopes isolated."""
        return [*self.scope, *columns]

    def ids(self, table: str) -> DataFrame:
        """Select the scope and ID columns of a stored table."""
        return self[table].select(self.key(TABLES[table].id_column))

    def existing(self, df: DataFrame, *tables: str) -> DataFrame:
        """Drop rows whose foreign key to any of `tables` is null or unmatched."""
        for table in tables:
            df = df.join(
                self.ids(table), self.key(TABLES[table].id_column), "left_semi"
            )
        return df

    def is_current_in(self, output: Release, name: str) -> bool:
        """Return whether this registry and `output` read the table from the same paths."""
        return (
            name not in self._given
            and name in output
            and self._find(name) == output.paths(name)
        )

    def version(self, name: str) -> tuple | None:
        """Return a table's paths and modification times, or None if supplied as a DataFrame."""
        if name in self._given:
            return None
        return tuple(
            (p, filesystem.get_modification_time(self.release.spark, p))
            for p in self.paths(name)
        )

    def _find(self, name: str) -> list[str]:
        if self.release is None:
            return []
        if name in self.release:
            return self.release.paths(name)
        candidates = (
            f"{self.release.folder}/{name}.{suffix}" for suffix in ("parquet", "csv")
        )
        return next(
            ([p] for p in candidates if filesystem.exists(self.release.spark, p)), []
        )

    def _read(self, name: str, declared: bool) -> DataFrame:
        paths = self.paths(name)
        spark = self.release.spark
        if paths[0].endswith(".csv"):
            return read_csv_table(spark, paths[0], TABLES[name])
        reader = spark.read.schema(TABLES[name].ddl) if declared else spark.read
        return reader.parquet(*paths)


Source = str | os.PathLike | Registry


def open_registries(spark: SparkSession, source: Source) -> Registry:
    """Open a directory that may contain multiple loads, as written by a refresh from dumps."""
    apply_scale_settings(spark)
    if isinstance(source, Registry):
        return source
    release = latest_release(spark, os.fspath(source))
    has_load_scope = "terms" in release and set(LOAD_SCOPE) <= set(
        release["terms"].columns
    )
    return Registry(release=release, scope=LOAD_SCOPE if has_load_scope else ())


def open_registry(spark: SparkSession, source: Source) -> Registry:
    """Open a single registry from a directory of table files or published releases.

    Raises:
        ValueError: If the source contains multiple registries, whose IDs could collide.
    """
    registry = open_registries(spark, source)
    if registry.scope:
        raise ValueError(
            f"these tables hold a registry per {registry.scope}; use Registry.within"
        )
    return registry
