"""Materialization of intermediate results in the cluster's shared checkpoint directory.

A materialized table survives executor loss and truncates the lineage of an iterative job. It also
gives the planner accurate size statistics, so it is broadcast only when it is actually small.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

P = ParamSpec("P")

_folder_of: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
_intermediate_folders: ContextVar[list[TemporaryFolder]] = ContextVar("by_products")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    A single-machine session without that setting is given a temporary folder.

    Raises:
        RuntimeError: On a cluster that names no folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollbook-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Compute `rows` once, write them to Parquet with the given `options` and read them back.

    The files are kept until the enclosing `materialized` function returns or, if there is none,
    until the application exits.
    """
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    _intermediate_folders.get([]).append(folder)
    materialized_df = _write_and_read(spark, rows, folder, **options)
    _folder_of[materialized_df] = folder
    return materialized_df


def materialized(compute: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to materialize its result and clean up its intermediate results."""

    @wraps(compute)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_folders = _intermediate_folders.get([])
        inner_folders = []
        token = _intermediate_folders.set(inner_folders)
        try:
            result = materialize(compute(*args, **kwargs))
            outer_folders.append(inner_folders.pop())
            return result
        finally:
            _intermediate_folders.reset(token)
            for folder in inner_folders:
                folder.discard()

    return wrapper


def discard(*dataframes: DataFrame) -> None:
    """Delete `materialize` results that are no longer needed. Other DataFrames are ignored."""
    for df in dataframes:
        if folder := _folder_of.pop(df, None):
            folder.discard()


def transfer_to_session(materialized_df: DataFrame, spark: SparkSession) -> DataFrame:
    """Reopen a `materialize` result in another session, transferring ownership of its files."""
    folder = _folder_of.pop(materialized_df)
    reopened_df = spark.read.schema(materialized_df.schema).parquet(folder.path)
    _folder_of[reopened_df] = folder
    return reopened_df


def replace_checkpoint(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize the next iteration's state and discard the previous checkpoint."""
    materialized_df = materialize(rows)
    discard(previous_df)
    return materialized_df


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` and delete the files on context exit. Intended for long-running jobs."""
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    try:
        yield _write_and_read(spark, rows, folder)
    finally:
        folder.discard()


def _write_and_read(
    spark: SparkSession, rows: DataFrame, folder: TemporaryFolder, **options: str
) -> DataFrame:
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.options(**options).mode("append").parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)
