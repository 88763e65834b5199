"""Set-based inserts and upserts that use one join per batch instead of an index lookup per row.

As with a SQL unique constraint, a key containing a null never conflicts.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from rollbook.operators.frames import union_all
from rollbook.operators.numbering import Order, number_rows
from rollbook.operators.skew import join_aggregates
from rollbook.session import run_concurrently
from rollbook.sources.scratch import materialize

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


class DuplicateKeyError(ValueError):
    """Raised when an upsert batch has duplicate keys, making the result depend on row order."""


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order`, using partial aggregation before the shuffle."""
    return _pick_per_key(df, keys, order, F.min)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by `order`. Nulls sort first."""
    return _pick_per_key(df, keys, order, F.max)


def _pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [column for column in df.columns if column not in (*keys, *order)]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*order, *other_cols)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*")


def filter_matching_keys(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `target` rows whose key is in `batch`. A small batch avoids shuffling `target`."""
    return join_aggregates(target, batch.select(*keys).distinct(), keys, "left_semi")


def filter_new_keys(
    batch: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `batch` rows whose key is not in `target`."""
    existing_keys = filter_matching_keys(target.select(*keys), batch, keys).distinct()
    return batch.join(existing_keys, list(keys), "left_anti")


def get_rows_to_insert(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return rows to insert, skipping existing keys and keeping the first per key by `order`."""
    null_key_rows = batch.filter(" OR ".join(f"{column} IS NULL" for column in keys))
    deduplicated = first_per_key(batch.dropna(subset=list(keys)), keys, order)
    return filter_new_keys(deduplicated, target, keys).unionByName(null_key_rows)


def assign_ids(
    batch: DataFrame, target: DataFrame, id_column: str, order: Order
) -> DataFrame:
    """Assign `batch` consecutive ids after the maximum in `target`, or from 1 if it is empty."""
    numbered, (max_id,) = run_concurrently(
        batch.sparkSession,
        [
            partial(number_rows, batch, order, id_column),
            target.agg(F.max(id_column)).first,
        ],
    )
    return numbered.withColumn(id_column, col(id_column) + (max_id or 0))


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    id_column: str,
    insert_order: Order,
    update_if: Column | None = None,
) -> DataFrame:
    """Update `value_cols` on target rows that match a batch key, and insert unmatched batch rows.

    Updated rows keep their ids, and nulls in the batch overwrite existing values.

    Args:
        batch: At most one row per key. It is read several times, so materialize it first if it is
            expensive to compute.
        insert_order: The sort order used to assign ids to inserted rows.
        update_if: Batch rows that fail this condition never update, but are inserted if unmatched.

    Returns:
        The full table with two extra columns: ``outcome`` (``inserted``, ``updated`` or ``kept``)
        and ``previous``, a struct of the overwritten values. Inserted and updated rows are
        materialized, so selecting only those doesn't rescan `target`.

    Raises:
        DuplicateKeyError: If the batch contains duplicate keys.
    """
    duplicates = (
        batch.dropna(subset=list(keys)).groupBy(*keys).count().filter("count > 1")
    )
    new_values = when(
        lit(True) if update_if is None else update_if, struct(*value_cols)
    )
    matched = join_aggregates(
        target, batch.select(*keys, new_values.alias("_new")), keys
    )
    duplicate, matched = run_concurrently(
        batch.sparkSession, [duplicates.first, partial(materialize, matched)]
    )
    if duplicate:
        raise DuplicateKeyError(
            f"the batch holds a key more than once: {duplicate.asDict()}"
        )

    unmatched = batch.join(matched.select(*keys).distinct(), list(keys), "left_anti")
    updated = matched.dropna(subset="_new").withColumns(
        {
            "previous": struct(*value_cols),
            **{name: col("_new")[name] for name in value_cols},
        }
    )
    by_outcome = {
        KEPT: target.join(updated.select(id_column), id_column, "left_anti"),
        UPDATED: updated,
        INSERTED: assign_ids(unmatched, target, id_column, insert_order),
    }
    merged = union_all(
        df.withColumn("outcome", lit(name)) for name, df in by_outcome.items()
    )
    return merged.select(*target.columns, "outcome", "previous")
