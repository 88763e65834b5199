"""Schemas of the eight stored tables and the five raw inputs."""

from collections.abc import Mapping
from dataclasses import dataclass

GRADE_TYPE = "decimal(5,2)"

# These int columns hold a time of day as seconds since midnight.
TIME_OF_DAY_COLUMNS = ("start_time", "end_time")


@dataclass(frozen=True)
class Table:
    """A table's name and its ordered mapping of column names to Spark SQL types."""

    name: str
    columns: Mapping[str, str]

    @property
    def id_column(self) -> str:
        """The first column, which foreign keys in other tables reference."""
        return next(iter(self.columns))

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.columns.items()
        )


def _declare_tables(**tables: Mapping[str, str]) -> dict[str, Table]:
    return {name: Table(name, columns) for name, columns in tables.items()}


STORED_TABLES = _declare_tables(
    students={
        "student_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "created_at": "timestamp_ntz",
    },
    instructors={"instructor_id": "bigint", "full_name": "string", "email": "string"},
    courses={
        "course_id": "bigint",
        "course_code": "string",
        "title": "string",
        "credits": "int",
    },
    terms={
        "term_id": "bigint",
        "name": "string",
        "start_date": "date",
        "end_date": "date",
    },
    course_offerings={
        "offering_id": "bigint",
        "course_id": "bigint",
        "term_id": "bigint",
        "instructor_id": "bigint",
        "capacity": "int",
    },
    schedule_sessions={
        "session_id": "bigint",
        "offering_id": "bigint",
        "day_of_week": "int",
        "start_time": "int",
        "end_time": "int",
    },
    enrollments={
        "enrollment_id": "bigint",
        "offering_id": "bigint",
        "student_id": "bigint",
        "status": "string",
        "final_grade": GRADE_TYPE,
    },
    course_prerequisites={"course_id": "bigint", "prereq_course_id": "bigint"},
)

_DUMP_COLUMNS = {
    "row_id": "bigint",
    "load_id": "bigint",
    "target_table": "string",
    "payload": "string",
}

RAW_INPUTS = _declare_tables(
    enrollment_changes={
        "change_id": "bigint",
        "offering_id": "bigint",
        "student_id": "bigint",
        "status": "string",
        "final_grade": GRADE_TYPE,
        "changed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    term_plans={
        "plan_id": "bigint",
        "term_name": "string",
        "course_code": "string",
        "capacity": "int",
        "prereq_codes": "array<string>",
        "first_student_id": "bigint",
        "last_student_id": "bigint",
        "status": "string",
        "final_grade": GRADE_TYPE,
    },
    delete_requests={
        "request_id": "bigint",
        "student_id": "bigint",
        "offering_id": "bigint",
        "course_id": "bigint",
        "instructor_id": "bigint",
        "term_id": "bigint",
        "requested_at": "timestamp_ntz",
        "reason": "string",
    },
    load_rows=_DUMP_COLUMNS,
    catalogue_rows=_DUMP_COLUMNS,
)

TABLES = STORED_TABLES | RAW_INPUTS

# Columns with the same name have the same type in every stored table, so one wide schema fits all.
RECORD_COLUMNS = {
    column: sql_type
    for table in STORED_TABLES.values()
    for column, sql_type in table.columns.items()
}

# The natural key of an enrollment: one student in one offering.
ENROLLMENT_KEY = ["offering_id", "student_id"]

# Each dump is an independent registry, so its ids are scoped to its load.
LOAD_SCOPE = ["load_id"]
