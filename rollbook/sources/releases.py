"""Atomic publishing of multiple tables.

Each table is written to a new directory, ``<output>/<table>/<release>-<tag>``. A small manifest,
``<output>/_releases/<release>.json``, is written last and lists the directories that make up each
table. Readers use the latest manifest, so they never see partial output from a failed run, and a
job can safely replace a table that it is reading. Nothing is overwritten or deleted.

A *log* is a table that records operations on other tables, such as which changes were applied.
It is dropped from the manifest when a table it tracks is replaced by data that was not derived
from that table's previous version.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.session import run_concurrently
from rollbook.sources import filesystem
from rollbook.sources.scratch import get_checkpoint_dir

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Layout:
    """The Spark file format, format options and partition columns used to store tables."""

    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()


PARQUET = Layout()


@dataclass(frozen=True)
class Release:
    """A consistent snapshot of an output directory. Release 0 is the empty snapshot.

    A *draft* is a release whose changes are written but not yet visible to readers. It keeps the
    number of its base release until it is committed.

    Attributes:
        notes: Small metadata values published with the tables, such as a load timestamp.
    """

    spark: SparkSession
    folder: str
    number: int = 0
    tables: Mapping[str, dict[str, Any]] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table using the schema it was written with."""
        return self.read(name, self.paths(name))

    def read(self, name: str, paths: list[str]) -> DataFrame:
        """Read only the given `paths` of a table."""
        entry = self.tables[name]
        schema = StructType.fromJson(entry["schema"])
        df = self.spark.read.load(paths, entry["format"], schema, **entry["options"])
        return df if df.columns == schema.names else df.select(schema.names)

    def paths(self, name: str) -> list[str]:
        """Return a table's data directories, oldest first."""
        return [f"{self.folder}/{part}" for part in self.tables[name]["parts"]]

    def subjects(self, log_name: str) -> list[str]:
        """Return the names of the tables that a log tracks."""
        return self.tables[log_name].get("subjects", [])

    def unused_part(self, name: str) -> str:
        """Generate a unique part path for the next release, relative to the output directory."""
        return f"{name}/{self.number + 1:06d}-{uuid.uuid4().hex[:12]}"

    def draft(
        self,
        replace: Tables | None = None,
        append: Tables | None = None,
        notes: Mapping[str, Any] | None = None,
        layout: Layout = PARQUET,
        continued: Collection[str] = (),
        logs: Mapping[str, Collection[str]] | None = None,
    ) -> Release:
        """Write tables concurrently and return a draft that is not yet visible to readers.

        Args:
            replace: Tables whose contents are replaced. Unlisted tables carry over.
            append: Rows to append, after any replacement.
            notes: Metadata to add or update.
            layout: The storage layout for all tables written by this call.
            continued: Replaced tables that were derived from their previous version and therefore
                keep their logs.
            logs: For each log written by this call, the tables that it tracks.

        Raises:
            ValueError: If appended rows don't match the schema of the target table.
        """
        replace, append, logs = replace or {}, append or {}, logs or {}
        reloaded = set(replace) - set(continued)
        tables = {
            name: entry
            for name, entry in self.tables.items()
            if name not in replace and reloaded.isdisjoint(self.subjects(name))
        }
        batches = [*replace.items(), *append.items()]
        parts = [self.unused_part(name) for name, _ in batches]
        for (name, df), part in zip(batches, parts, strict=True):
            previous_entry = tables.get(
                name, {"schema": df.schema.jsonValue(), "parts": []}
            )
            expected_schema = StructType.fromJson(
                previous_entry["schema"]
            ).simpleString()
            if df.schema.simpleString() != expected_schema:
                raise ValueError(
                    f"rows appended to {name} must have its columns: {expected_schema}"
                )
            tables[name] = {
                "format": layout.format,
                "options": dict(layout.options),
                "schema": df.schema.jsonValue(),
                "parts": [*previous_entry["parts"], part],
                "subjects": sorted(logs.get(name, ())),
            }
        writes = zip(batches, parts, strict=True)
        run_concurrently(
            self.spark, [partial(self._write, df, p, layout) for (_, df), p in writes]
        )
        return dataclasses.replace(
            self, tables=tables, notes={**self.notes, **(notes or {})}
        )

    def commit(self) -> Release:
        """Commit this draft as the latest release.

        Raises:
            FileExistsError: If another run has published since the base release was read.
        """
        manifest = json.dumps({"tables": self.tables, "notes": self.notes})
        filesystem.create_text_file(
            self.spark, _manifest_path(self.folder, self.number + 1), manifest
        )
        return dataclasses.replace(self, number=self.number + 1)

    def publish(self, replace: Tables | None = None, **draft_kwargs: Any) -> Release:
        """Run `draft` and `commit` in one step."""
        return self.draft(replace, **draft_kwargs).commit()

    def _write(self, df: DataFrame, part: str, layout: Layout) -> None:
        df.write.save(
            f"{self.folder}/{part}",
            layout.format,
            partitionBy=list(layout.partition_by) or None,
            **layout.options,
        )


def latest_release(spark: SparkSession, folder: str | None) -> Release:
    """Return the latest release in `folder`, or in a new checkpoint subdirectory if it is None."""
    if folder is None:
        return Release(spark, f"{get_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}")
    folder = str(folder).rstrip("/")
    release_number = _find_latest_release_number(spark, folder)
    if release_number == 0:
        return Release(spark, folder)
    manifest = json.loads(
        filesystem.read_text(spark, _manifest_path(folder, release_number))
    )
    return Release(spark, folder, release_number, **manifest)


def publish_table(
    spark: SparkSession, output_dir: str | None, name: str, df: DataFrame
) -> DataFrame:
    """Publish a single table and read it back."""
    return latest_release(spark, output_dir).publish({name: df})[name]


def _manifest_path(folder: str, release_number: int) -> str:
    return f"{folder}/_releases/{release_number:06d}.json"


def _find_latest_release_number(spark: SparkSession, folder: str) -> int:
    """Binary search the consecutive release numbers to avoid listing a stream's many manifests."""

    def is_unpublished(release_number: int) -> bool:
        return not filesystem.exists(spark, _manifest_path(folder, release_number))

    upper_bound = 1
    while not is_unpublished(upper_bound):
        upper_bound *= 2
    return bisect_left(range(1, upper_bound), True, key=is_unpublished)
