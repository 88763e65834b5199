"""Tests for boilerplate removal against hand-computed results and reference SQL."""

import duckdb

from rollbook.llm.jobs import (
    DOCUMENTS_WITHOUT_BOILERPLATE_SQL,
    documents_without_boilerplate,
)
from rollbook.llm.lines import (
    line_occurrences,
    remove_boilerplate,
    find_boilerplate_lines,
)
from tests.llm.corpus import make_documents_df
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    rows = [
        (1, "Menu\nours\n\nstory one", None, "a"),
        (2, "ours\n Menu\t\r\nours\n", None, "a"),
        (3, "Menu\nMenu", None, "b"),
        (3, "Menu\nMenu", None, "b"),
        (3, "ours\n\nother text, same id", None, "b"),
        (None, "menu\nMenu", None, ""),
        (5, "Menu\nours", None, None),
        (6, None, None, "c"),
        (7, "", None, "c"),
        (8, "Menu\nlong\n" * 20_000, None, "a"),
    ]
    input_df = make_documents_df(spark, rows)
    cleaned_df = remove_boilerplate(
        input_df.withColumn("n_lines", input_df.text), min_sites=3
    )
    assert collect_sorted_rows(
        cleaned_df.select("doc_id", "text", "n_lines", "n_removed")
    ) == [
        (1, "ours\n\nstory one", 4, 1),
        (2, "ours\nours\n", 4, 1),
        (3, "", 2, 2),
        (3, "", 2, 2),
        (3, "ours\n\nother text, same id", 3, 0),
        (5, "ours", 2, 1),
        (6, None, 0, 0),
        (7, "", 1, 0),
        (8, "long\n" * 20_000, 40_001, 20_000),
        (None, "menu", 2, 1),
    ]
    assert_same_rows(
        cleaned_df.drop("text", "n_lines", "n_removed"), input_df.drop("text")
    )
    assert "Python" not in get_physical_plan(cleaned_df)


def test_counts_near_threshold_are_exact_with_low_precision_sketches(spark):
    site_counts = [3, *range(190, 211), 900]
    rows = [
        (
            n,
            "\n".join(f"on {count}" for count in site_counts if n < count),
            None,
            f"s{n}",
        )
        for n in range(900)
    ]
    boilerplate_rows = find_boilerplate_lines(
        line_occurrences(make_documents_df(spark, rows)), 200, sketch_bits=7
    ).collect()
    assert sorted(row.sites for row in boilerplate_rows if row.exact) == list(
        range(200, 211)
    )
    assert [700 < row.sites < 1100 for row in boilerplate_rows if not row.exact] == [
        True
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(make_documents_df(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, medium):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium}/documents.parquet").create_view("documents")
        expected = connection.sql(DOCUMENTS_WITHOUT_BOILERPLATE_SQL).to_arrow_table()
    assert_same_rows(documents_without_boilerplate(spark, medium), expected)
