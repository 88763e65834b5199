"""Test each declared rule by injecting one violation of it. All records are synthetic."""

import json

import pytest

from rollbook import integrity
from rollbook.model.rules import RULES
from tests.support import add_row_ids, collect_rows, collect_sorted_rows, write_registry

VALID_RECORDS = {
    "students": {"student_id": 1, "first_name": "A", "last_name": "B", "email": "a@x"},
    "instructors": {"instructor_id": 1, "full_name": "C", "email": "c@x"},
    "courses": {"course_id": 1, "course_code": "C1", "title": "T", "credits": 10},
    "terms": {
        "term_id": 1,
        "name": "S",
        "start_date": "2025-01-01",
        "end_date": "2025-01-02",
    },
    "course_offerings": {"offering_id": 1, "course_id": 1, "term_id": 1, "capacity": 1},
    "schedule_sessions": {"session_id": 1, "start_time": "09:00", "end_time": "10:00"},
    "enrollments": {"enrollment_id": 1, "offering_id": 1, "student_id": 1},
    "course_prerequisites": {"course_id": 1, "prereq_course_id": 3},
}
VALID_DUMP = [
    *VALID_RECORDS.items(),
    ("courses", VALID_RECORDS["courses"] | {"course_id": 3, "course_code": "C3"}),
]
# Overrides that derive a second valid record from each base record.
SECOND_RECORD_OVERRIDES = {
    "students": {"student_id": 2, "email": "A@x"},
    "instructors": {"instructor_id": 2, "email": "a@x"},
    "courses": {"course_id": 2, "course_code": "C2"},
    "terms": {"term_id": 2, "name": "S "},
    "course_offerings": {"offering_id": 2},
    "schedule_sessions": {"session_id": 2},
    "enrollments": {"enrollment_id": 2, "student_id": None},
    "course_prerequisites": {"course_id": 3, "prereq_course_id": 1},
}
REQUIRED_COLUMNS = {
    "students": "first_name last_name email",
    "instructors": "full_name email",
    "courses": "course_code title credits",
    "terms": "name start_date end_date",
    "course_offerings": "capacity",
    "schedule_sessions": "start_time end_time",
}
FOREIGN_KEY_COLUMNS = {
    "course_offerings": "course_id term_id instructor_id",
    "schedule_sessions": "offering_id",
    "enrollments": "offering_id student_id",
    "course_prerequisites": "course_id prereq_course_id",
}
EDGE_KEY = "course_id,prereq_course_id"
# (table, rule kind, columns, overrides that make the second record violate only that rule)
VIOLATION_CASES = [
    *(
        (t, "not_null", c, {c: None})
        for t, columns in REQUIRED_COLUMNS.items()
        for c in columns.split()
    ),
    *(
        (t, "foreign_key", c, {c: 9})
        for t, columns in FOREIGN_KEY_COLUMNS.items()
        for c in columns.split()
    ),
    *(
        (t, "primary_key", [*VALID_RECORDS[t]][0], {[*VALID_RECORDS[t]][0]: 1})
        for t in [*VALID_RECORDS][:-1]
    ),
    (
        "course_prerequisites",
        "primary_key",
        EDGE_KEY,
        VALID_RECORDS["course_prerequisites"],
    ),
    ("students", "unique", "email", {"email": "a@x"}),
    ("instructors", "unique", "email", {"email": "c@x"}),
    ("courses", "unique", "course_code", {"course_code": "C1"}),
    ("terms", "unique", "name", {"name": "S"}),
    ("enrollments", "unique", "offering_id,student_id", {"student_id": 1}),
    ("courses", "domain", "credits", {"credits": 11}),
    ("course_offerings", "domain", "capacity", {"capacity": 0}),
    ("schedule_sessions", "domain", "day_of_week", {"day_of_week": 8}),
    ("enrollments", "domain", "status", {"status": "Enrolled"}),
    ("terms", "row", "start_date,end_date", {"end_date": "2025-01-01"}),
    ("schedule_sessions", "row", "start_time,end_time", {"end_time": "09:00"}),
    ("course_prerequisites", "row", EDGE_KEY, {"prereq_course_id": 3}),
]


@pytest.fixture(scope="module")
def dumps(tmp_path_factory):
    """Write violation case n as load n, and both valid records of every table as load -1."""
    rows = [(-1, *record) for record in VALID_DUMP] + [
        (-1, t, VALID_RECORDS[t] | SECOND_RECORD_OVERRIDES[t]) for t in VALID_RECORDS
    ]
    for load_id, (table, _, _, overrides) in enumerate(VIOLATION_CASES):
        invalid_record = (
            table,
            VALID_RECORDS[table] | SECOND_RECORD_OVERRIDES[table] | overrides,
        )
        rows += [(load_id, *record) for record in [*VALID_DUMP, invalid_record]]
    rows = add_row_ids(
        *((load_id, table, json.dumps(record)) for load_id, table, record in rows)
    )
    return write_registry(tmp_path_factory.mktemp("faults"), load_rows=rows)


def test_validation_reports_only_the_injected_violation_per_load(spark, dumps):
    assert len({case[:3] for case in VIOLATION_CASES}) == len(RULES) == 42
    results = collect_rows(integrity.validate_load(spark, dumps))
    assert {row[0] for row in results if row[-1]} == {-1}
    assert sorted(row[:-1] for row in results if row[-2]) == [
        (load_id, table, kind, columns, 2 if kind in ("primary_key", "unique") else 1)
        for load_id, (table, kind, columns, _) in enumerate(VIOLATION_CASES)
    ]


@pytest.mark.parametrize("kind", ["not_null", "primary_key", "unique"])
def test_dump_audits_report_loads_with_injected_violations(spark, dumps, kind):
    load_id_expr = "bigint(source)" if kind == "unique" else "load_id"
    violations = getattr(integrity, f"audit_{kind}")(spark, dumps).selectExpr(
        load_id_expr, "table_name"
    )
    expected = [
        (load_id, case[0])
        for load_id, case in enumerate(VIOLATION_CASES)
        if case[1] == kind
    ]
    assert collect_sorted_rows(violations.distinct()) == expected


def test_stored_table_audits_report_one_violation_per_rule(spark, registry):
    tables = registry(
        courses=[(1, "C1", "T", 0), (2, "C2", "T", 1)],
        terms=[(1, "S", "2025-01-01", "2025-01-01")],
        course_offerings=[(1, 9, 9, 9, 0), (2, None, None, None, 1)],
        schedule_sessions=[(1, 9, 0, 5, 5), (2, None, None, 5, 6)],
        enrollments=[(1, 9, 9, " enrolled"), (2,)],
        course_prerequisites=[(9, 9), (1, 2)],
    )
    audits = (
        integrity.audit_domain,
        integrity.audit_row_rules,
        integrity.audit_foreign_keys,
    )
    for kind, audit in zip(("domain", "row", "foreign_key"), audits, strict=True):
        expected = sorted((case[0],) for case in VIOLATION_CASES if case[1] == kind)
        assert (
            collect_sorted_rows(audit(spark, tables).select("table_name")) == expected
        )
