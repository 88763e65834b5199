"""A published table that supports streaming upserts without a full rewrite for every batch."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, struct

from rollbook.operators.merge import last_per_key, filter_matching_keys
from rollbook.session import get_broadcast_threshold
from rollbook.sources import filesystem
from rollbook.sources.releases import Layout, Release
from rollbook.streaming.lookups import (
    BUCKET,
    SMALL_ROW_GROUPS,
    build_bucket_filter,
    with_bucket,
)

_DELETED = "_deleted"
_RELEASE = "_release"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: upserts are appended, and reads return the latest row for each key.

    Rows are sorted by bucket, so looking up a few keys reads only a few row groups.

    Attributes:
        newest_by: The columns that order rows with the same key. Defaults to upsert order.
        found_by: The key columns used for lookups. Defaults to the full key.
        max_parts: The number of parts at which the next upsert compacts them all into one.
    """

    name: str
    key: Sequence[str]
    newest_by: Sequence[str] = (_RELEASE,)
    found_by: Sequence[str] = ()
    max_parts: int = 32

    def read(self, release: Release, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to those matching `among` on `found_by`."""
        base_path, *delta_paths = release.paths(self.name)
        lookup_key = self.found_by or self.key
        bucket_filter = (
            None if among is None else build_bucket_filter(among, lookup_key)
        )

        def read_parts(paths: list[str]) -> DataFrame:
            parts_df = release.read(self.name, paths)
            parts_df = (
                parts_df if bucket_filter is None else parts_df.filter(bucket_filter)
            )
            return (
                parts_df
                if among is None
                else filter_matching_keys(parts_df, among, lookup_key)
            )

        df = read_parts([base_path])
        if (
            delta_paths
            and among is None
            and not _can_broadcast(release.spark, delta_paths)
        ):
            # The base part has to be shuffled anyway, so merge with a single join.
            df = self._overlaid(df, read_parts(delta_paths))
        elif delta_paths:
            # The base part holds most of the table, so deduplicate only the upserted keys.
            upserts = read_parts(delta_paths)
            candidates = filter_matching_keys(df, upserts, self.key).unionByName(
                upserts
            )
            unchanged_df = df.join(upserts, list(self.key), "left_anti")
            df = unchanged_df.unionByName(
                last_per_key(candidates, self.key, self.newest_by)
            )
        return df.filter(~col(_DELETED)).drop(_DELETED, _RELEASE, BUCKET)

    def upsert(
        self, release: Release, df: DataFrame, deleted: DataFrame | None = None
    ) -> Release:
        """Return a draft that upserts `df` and removes `deleted`. Keys must be unique across both."""
        changes = df.withColumn(_DELETED, lit(False))
        if deleted is not None:
            changes = changes.unionByName(deleted.withColumn(_DELETED, lit(True)))
        versioned_df = changes.withColumn(_RELEASE, lit(release.number + 1))
        versioned_df = with_bucket(versioned_df, self.found_by or self.key)
        layout = Layout(options=SMALL_ROW_GROUPS)
        if self.name not in release:
            return release.draft(
                {self.name: versioned_df.orderBy(BUCKET, *self.key)}, layout=layout
            )
        existing_df = release[self.name]
        if len(release.paths(self.name)) < self.max_parts:
            delta_df = versioned_df.select(existing_df.columns).sortWithinPartitions(
                BUCKET
            )
            return release.draft(append={self.name: delta_df}, layout=layout)
        latest_df = last_per_key(
            existing_df.unionByName(versioned_df), self.key, self.newest_by
        )
        compacted_df = latest_df.filter(~col(_DELETED)).select(existing_df.columns)
        return release.draft(
            {self.name: compacted_df.orderBy(BUCKET, *self.key)}, layout=layout
        )

    def _overlaid(self, base_df: DataFrame, upserts: DataFrame) -> DataFrame:
        """Return the latest row per key in one pass over `base_df`, whose keys must be unique."""
        upserts = last_per_key(upserts, self.key, self.newest_by)
        value_columns = [column for column in upserts.columns if column not in self.key]
        # The unmatched side of the outer join is all nulls, which sort first.
        latest_row = greatest(
            *(struct(*(df[c] for c in value_columns)) for df in (base_df, upserts))
        )
        latest_df = base_df.join(upserts, list(self.key), "full").select(
            *self.key, latest_row.alias("_row")
        )
        value_fields = [
            f"_row.{column}" for column in base_df.columns if column in value_columns
        ]
        return latest_df.select(*self.key, *value_fields)


def _can_broadcast(spark: SparkSession, paths: list[str]) -> bool:
    return sum(
        filesystem.get_size_bytes(spark, path) for path in paths
    ) <= get_broadcast_threshold(spark)
