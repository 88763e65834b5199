"""Key lookups for small micro-batches that avoid full scans of large tables.

Keys are hashed into buckets, and tables are written sorted by bucket with small row groups. A filter
on the batch's buckets then lets the Parquet reader skip nearly all row groups.
"""

from collections.abc import Sequence
from contextvars import Context

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rollbook.operators.merge import filter_matching_keys
from rollbook.sources.registry import Registry
from rollbook.sources.scratch import discard, materialize

BUCKET = "_bucket"
SMALL_ROW_GROUPS = {"parquet.block.size": str(256 << 10)}

# Fall back to a full scan when a batch has more buckets than this.
_MAX_FILTER_BUCKETS = 256


def with_bucket(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Add the `BUCKET` column, a 32-bit hash of the key columns."""
    return df.withColumn(BUCKET, F.hash(*key_columns))


def build_bucket_filter(
    batch_df: DataFrame, key_columns: Sequence[str]
) -> Column | None:
    """Return a predicate matching the batch's buckets, or None if there are too many."""
    bucket_rows = (
        with_bucket(batch_df, key_columns)
        .select(BUCKET)
        .distinct()
        .limit(_MAX_FILTER_BUCKETS + 1)
        .collect()
    )
    return (
        expr(_build_or_predicate([bucket for (bucket,) in bucket_rows]))
        if len(bucket_rows) <= _MAX_FILTER_BUCKETS
        else None
    )


def _build_or_predicate(buckets: list[int]) -> str:
    """Build a balanced OR of equalities, as Parquet prunes a long IN list only by its min and max."""
    if len(buckets) < 2:
        return f"{BUCKET} = {buckets[0]}" if buckets else "false"
    return (
        f"({_build_or_predicate(buckets[::2])} OR {_build_or_predicate(buckets[1::2])})"
    )


class LookupCache:
    """A per-stream cache of stored tables, sorted by bucket.

    A table is cached when a second small batch reads the same version of it, and is evicted when
    that version changes. A table supplied as a DataFrame has no version and is always scanned.
    """

    def __init__(self) -> None:
        self._versions: dict[str, tuple | None] = {}
        self._copies: dict[str, DataFrame] = {}

    def narrowed(
        self, db: Registry, batch_df: DataFrame, key_column: str, *tables: str
    ) -> Registry:
        """Return the registry with `tables` filtered to rows matching the batch on `key_column`."""
        bucket_filter = build_bucket_filter(batch_df, [key_column])
        filtered_tables = {}
        for name in tables:
            cached_df = (
                None if bucket_filter is None else self._copy(db, name, key_column)
            )
            df = db[name] if cached_df is None else cached_df.filter(bucket_filter)
            filtered_tables[name] = filter_matching_keys(
                df, batch_df, [key_column]
            ).select(db[name].columns)
        return db.with_tables(**filtered_tables)

    def parents_of(self, db: Registry, changes: DataFrame) -> Registry:
        """Return the registry with only the students and offerings referenced by `changes`."""
        db = self.narrowed(db, changes, "student_id", "students")
        return self.narrowed(db, changes, "offering_id", "course_offerings")

    def _copy(self, db: Registry, name: str, key_column: str) -> DataFrame | None:
        version = db.version(name)
        if version is None or version != self._versions.get(name):
            self._versions[name] = version
            if name in self._copies:
                discard(self._copies.pop(name))
        elif name not in self._copies:
            sorted_df = with_bucket(db[name], [key_column]).orderBy(
                BUCKET, db[name].columns[0]
            )
            # Use an empty context so the cached table survives cleanup of the batch's intermediates.
            self._copies[name] = Context().run(
                materialize, sorted_df, **SMALL_ROW_GROUPS
            )
        return self._copies.get(name)
