"""Helpers for combining DataFrames and aligning their schemas."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame

from rollbook.model.tables import Table


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add missing columns with their default values. Nulls in existing columns are preserved."""
    return df.select(
        "*",
        *(
            value.alias(name)
            for name, value in defaults.items()
            if name not in df.columns
        ),
    )


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's declared columns in order and cast them to their declared types.

    Raises:
        ValueError: If a declared column is missing.
    """
    missing_cols = [column for column in table.columns if column not in df.columns]
    if missing_cols:
        raise ValueError(
            f"{table.name} lacks declared columns: {', '.join(missing_cols)}"
        )
    return df.selectExpr(
        *(
            f"CAST({name} AS {sql_type}) AS {name}"
            for name, sql_type in table.columns.items()
        )
    )


def suffix_columns(df: DataFrame, suffix: str, keep: Iterable[str]) -> DataFrame:
    """Append `suffix` to every column name not in `keep` to disambiguate the sides of a join."""
    keep_cols = set(keep)
    return df.toDF(
        *(name if name in keep_cols else name + suffix for name in df.columns)
    )
