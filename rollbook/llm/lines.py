"""Remove boilerplate, defined as lines that occur on many distinct sites.

Only the distinct site count matters, so a line repeated on every page of a single site is kept.
All steps use DataFrame expressions.

Texts are split on line feeds. Lines are compared by 64-bit hash after trimming spaces, tabs and
carriage returns. Blank lines are never treated as boilerplate.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    lit,
    posexplode,
    sequence,
    split,
    stack,
    transform,
    when,
    xxhash64,
)

from rollbook.llm.frames import row_struct
from rollbook.sources.scratch import materialize, staged

MIN_SITES = 5
SKETCH_BITS = 12

# Estimates within this many standard errors of the threshold are replaced by exact counts.
_SKETCH_ERROR_MARGIN = 6
_TRIM_CHARS = " \t\r"
_DOCUMENT_KEY = ["id_hash", "text_hash"]


def remove_boilerplate(
    documents: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    spare_copies_from: int | None = None,
) -> DataFrame:
    """Remove lines that occur on at least `min_sites` sites from the ``text`` column.

    All rows and columns are preserved, and ``n_lines`` and ``n_removed`` are added or replaced.
    Null text stays null and has zero lines; text containing only boilerplate becomes empty. Rows
    with a null site are cleaned but don't contribute to site counts. Duplicate rows and rows with
    duplicate or null ids are each cleaned based on their own text.

    Args:
        spare_copies_from: Leave a text unchanged if it is entirely boilerplate and has at least
            this many characters. It is assumed to be a widely copied document, so that later
            deduplication can keep one copy.
    """
    with staged(
        documents.sparkSession, line_occurrences(documents, site_col)
    ) as occurrences:
        boilerplate = find_boilerplate_lines(occurrences, min_sites, sketch_bits)
        removals = materialize(
            occurrences.join(boilerplate, "line_hash", "left_semi")
            .groupBy(_DOCUMENT_KEY)
            .agg(collect_set("line").alias("removed"))
        )
    joined_df = documents.select(row_struct(documents), *_document_key()).join(
        removals, _DOCUMENT_KEY, "left"
    )
    split_df = joined_df.select(
        "row",
        split("row.text", "\n").alias("lines"),
        coalesce("removed", array()).alias("removed"),
    )
    retained_idx = array_except(sequence(lit(0), array_size("lines") - 1), "removed")
    cleaned_text = array_join(transform(retained_idx, lambda i: col("lines")[i]), "\n")
    is_exempt = lit(False)
    if spare_copies_from is not None:
        is_exempt = ~col("rest").rlike(r"\S") & (
            length("row.text") >= spare_copies_from
        )
    cleaned_row = (
        col("row")
        .withField("text", when(is_exempt, col("row.text")).otherwise(col("rest")))
        .withField("n_lines", coalesce(array_size("lines"), lit(0)))
        .withField("n_removed", when(is_exempt, 0).otherwise(array_size("removed")))
    )
    # Wrap the text in a generator so it is evaluated once, not once per downstream reference.
    cleaned_df = split_df.select("*", stack(lit(1), cleaned_text).alias("rest"))
    return cleaned_df.select(cleaned_row.alias("row")).select("row.*")


def line_occurrences(documents: DataFrame, site_col: str = "source") -> DataFrame:
    """Return the document key, ``line``, ``line_hash`` and ``site`` for each non-blank line."""
    site_hash = when(col(site_col).isNotNull(), xxhash64(site_col))
    keyed_df = documents.select(*_document_key(), site_hash.alias("site"), "text")
    lines = keyed_df.select(
        *_DOCUMENT_KEY, "site", posexplode(split("text", "\n")).alias("line", "content")
    )
    content = btrim("content", lit(_TRIM_CHARS))
    return lines.filter(content != "").select(
        *_DOCUMENT_KEY, "line", xxhash64(content).alias("line_hash"), "site"
    )


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return ``line_hash``, ``sites`` and ``exact`` for lines on at least `min_sites` sites.

    Each task pre-aggregates its occurrences into one HyperLogLog sketch per line before merging, so
    a line on millions of sites shuffles only a few kilobytes per task. Exact counts, flagged by
    ``exact``, are computed only for estimates near the threshold, where site cardinality is low.
    """
    margin = max(
        1.0, _SKETCH_ERROR_MARGIN * 1.04 / math.sqrt(2**sketch_bits) * min_sites
    )
    line_sites = occurrences.select("line_hash", "site").dropna()
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    estimates = line_sites.groupBy("line_hash").agg(estimate.alias("sites"))
    candidates = estimates.filter(col("sites") >= min_sites - margin)
    with staged(occurrences.sparkSession, candidates) as candidates:
        exceeds_margin = col("sites") > min_sites + margin
        exact_counts = (
            line_sites.join(
                candidates.filter(~exceeds_margin), "line_hash", "left_semi"
            )
            .groupBy("line_hash")
            .agg(count_distinct("site").alias("sites"), lit(True).alias("exact"))
            .filter(col("sites") >= min_sites)
        )
        approx_counts = candidates.filter(exceeds_margin).withColumn(
            "exact", lit(False)
        )
        return materialize(approx_counts.unionByName(exact_counts))


def _document_key() -> list[Column]:
    """Build the join key. Removals depend only on the text; the id salts it to avoid skew."""
    return [xxhash64("doc_id").alias("id_hash"), xxhash64("text").alias("text_hash")]
