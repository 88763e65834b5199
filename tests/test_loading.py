"""Tests for the output of loading and provisioning jobs, including interrupted runs and reruns."""

import csv
import json
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from rollbook import (
    Release,
    latest_release,
    loading,
    open_registries,
    open_registry,
    provisioning,
    reports,
)
from rollbook.model.rules import RULES
from rollbook.model.tables import STORED_TABLES
from rollbook.operators.constraints import IntegrityError, find_violations
from rollbook.operators.frames import union_all
from rollbook.reports.term_reports import TERM_REPORTS
from tests.awkward import TEXTS
from tests.support import (
    TERMS,
    assert_same_rows,
    courses,
    add_row_ids,
    collect_rows,
    collect_sorted_rows,
    stop,
)


def make_student_payload(student_id, **overrides):
    """Return the JSON payload for a synthetic student record."""
    record = {
        "student_id": student_id,
        "first_name": "A",
        "last_name": "B",
        "email": f"{student_id}@x",
    }
    return json.dumps(record | overrides)


def test_full_refresh_is_atomic_per_load_and_keeps_release_on_interruption(
    spark, registry, output, monkeypatch
):
    input_dir = registry(
        load_rows=add_row_ids(
            (1, "students", make_student_payload(1)),
            (1, "students", make_student_payload(2, created_at=None)),
            (2, "students", make_student_payload(1)),
            (
                2,
                "enrollments",
                '{"enrollment_id": 1, "student_id": 2, "status": "Enrolled"}',
            ),
        )
    )
    load_time = datetime(2025, 7, 1, 12)
    loading.full_refresh(spark, input_dir, output, load_time=load_time)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Release, "commit", stop)
        loading.full_refresh(spark, input_dir, output)

    release = latest_release(spark, output)
    students_df = release["students"].select("load_id", "student_id", "created_at")
    assert collect_sorted_rows(students_df) == [(1, 1, load_time), (1, 2, None)]
    assert collect_rows(release["refused_rows"].select("row_id", "reasons")) == [
        (4, ["enrollments.domain(status)", "enrollments.foreign_key(student_id)"])
    ]


def test_refresh_publishes_tables_and_reports_in_one_release(spark, awkward, output):
    ranking_df = loading.refresh_and_report(spark, awkward, output)
    release = latest_release(spark, output)
    assert release.number == 1
    assert {*STORED_TABLES, *(report.__name__ for report in TERM_REPORTS)} <= set(
        release.tables
    )
    partition_dirs = {
        path.name
        for path in Path(*release.paths("enrollment_ranking")).glob("load_id=*")
    }
    assert (
        partition_dirs
        == {f"load_id={row.load_id}" for row in ranking_df.collect()}
        != set()
    )

    assert_same_rows(reports.enrollment_ranking(spark, output), ranking_df)
    single_load_df = reports.enrollment_ranking(
        spark, open_registries(spark, output).within(1)
    )
    assert_same_rows(single_load_df, ranking_df.filter("load_id = 1").drop("load_id"))
    with pytest.raises(ValueError, match="a registry per"):
        provisioning.offering_catalog(spark, output)


def test_salvage_load_keeps_valid_rows_and_quarantines_the_rest(spark, awkward, output):
    rejected_df = loading.salvage_load(spark, awkward, output)
    release = latest_release(spark, output)
    valid_df = union_all(
        release[t].selectExpr("*", f"'{t}' AS table_name") for t in STORED_TABLES
    )
    assert find_violations(valid_df, RULES, "table_name", ["load_id"]).isEmpty()
    raw_df = open_registry(spark, awkward).load_rows
    assert valid_df.count() + rejected_df.count() == raw_df.count()
    assert release["quarantine"].select(raw_df.columns).exceptAll(raw_df).isEmpty()


def test_conform_load_casts_or_quarantines_every_record(spark, awkward, output):
    fields_df = loading.conform_load(spark, awkward, output)
    release = latest_release(spark, output)
    raw_df = open_registry(spark, awkward).load_rows
    invalid_df = raw_df.join(
        fields_df.filter("outcome IN ('bad', 'unreadable')"), "row_id", "left_semi"
    )
    assert_same_rows(release["quarantine"].select(raw_df.columns), invalid_df)
    assert (
        sum(release[name].count() for name in STORED_TABLES)
        == raw_df.count() - invalid_df.count()
    )


def test_ancient_dates_are_loaded_unchanged(spark, registry):
    values = {"start_date": "0001-01-01", "end_date": "1582-10-10"}
    values["created_at"] = "0999-12-31 23:59:59"
    payload = json.dumps(values)
    input_dir = registry(
        load_rows=add_row_ids((1, "terms", payload), (1, "students", payload))
    )
    typed_df = (
        loading.conform_load(spark, input_dir)
        .dropna()
        .select("column_name", "typed_value")
    )
    assert dict(collect_rows(typed_df)) == values


def test_export_rosters_writes_standard_csv_partitioned_by_term(
    spark, registry, output
):
    names = [*TEXTS, "x" * 10_000, "nul\0byte", "\r", "\n", '"\r\n"']
    input_dir = registry(
        terms=TERMS,
        courses=courses(1),
        course_offerings=add_row_ids((1, 1, None, 5), (1, 2, None, 5)),
        students=[(n, name, name[::-1], f"{n}@x") for n, name in enumerate(names)],
        enrollments=[(n, n % 2 + 1, n, "enrolled") for n in range(len(names))],
    )
    exported_df = reports.export_rosters(spark, input_dir, output)
    expected = sorted((name, name[::-1]) for name in names)
    assert (
        collect_sorted_rows(exported_df.select("first_name", "last_name")) == expected
    )

    csv_paths = list(
        Path(*latest_release(spark, output).paths("rosters")).glob("*/*.csv")
    )
    assert {path.parent.name for path in csv_paths} == {"term_id=1", "term_id=2"}
    actual = []
    for path in csv_paths:
        with path.open(newline="", encoding="utf-8") as csv_file:
            actual += [
                (row["first_name"], row["last_name"])
                for row in csv.DictReader(csv_file)
            ]
    assert sorted(actual) == expected


def test_provisioning_does_not_publish_on_constraint_violation(spark, registry, output):
    input_dir = registry(
        terms=TERMS, courses=courses(1), term_plans=[(1, "Spring", "C1")]
    )
    with pytest.raises(IntegrityError, match=r"course_offerings.domain\(capacity\): 1"):
        provisioning.provision_terms(spark, input_dir, output, default_capacity=0)
    assert latest_release(spark, output).number == 0


def test_append_cohorts_assigns_unique_ids_without_duplicate_enrollments(
    spark, small, output
):
    report_rows = provisioning.append_cohorts(spark, small, output).collect()
    release = latest_release(spark, output)
    enrollments_df = release["enrollments"]
    appended_df = release["cohort_enrollments"]
    rows = enrollments_df.collect()
    key_counts = Counter((row.offering_id, row.student_id) for row in rows)
    appended_rows = appended_df.collect()
    assert (
        len(appended_rows)
        == sum(report_row.rows_appended for report_row in report_rows)
        > 0
    )
    assert all(
        key_counts[row.offering_id, row.student_id] == 1 for row in appended_rows
    )
    assert len({row.enrollment_id for row in rows}) == len(rows)
    existing_df = open_registry(spark, small).enrollments
    assert_same_rows(
        enrollments_df.join(appended_df, "enrollment_id", "left_anti"), existing_df
    )


def test_new_prerequisites_and_offerings_are_appended_to_existing_tables(
    spark, awkward, output
):
    db = open_registry(spark, awkward)
    new_edges_df = provisioning.resolve_prerequisites(spark, db, output).filter(
        "outcome = 'added'"
    )
    new_offerings_df = provisioning.plan_offerings(spark, db, output)
    output_db = open_registry(spark, output)
    assert_same_rows(output_db.offerings, db.offerings.union(new_offerings_df))
    assert_same_rows(
        output_db.prerequisites,
        db.prerequisites.union(new_edges_df[db.prerequisites.columns]),
    )
