"""The 42 integrity rules of the stored tables.

Parquet does not enforce constraints, so the rules are declared as data. Audits, load validation and
cascading deletes are all derived from this list.
"""

from dataclasses import dataclass

from rollbook.model.policy import STATUSES

NOT_NULL = "not_null"
PRIMARY_KEY = "primary_key"
UNIQUE = "unique"
DOMAIN = "domain"
ROW = "row"
FOREIGN_KEY = "foreign_key"


@dataclass(frozen=True)
class Rule:
    """An integrity constraint on a table.

    Attributes:
        check: For domain and row rules, a SQL predicate. False is a violation; NULL is not.
        parent: For foreign keys, the referenced table.
        cascades: For foreign keys, whether deleting the parent deletes the child (``CASCADE``).
            Otherwise, a child row blocks the deletion (``RESTRICT``).
    """

    table: str
    kind: str
    columns: tuple[str, ...]
    check: str | None = None
    parent: str | None = None
    cascades: bool = False

    @property
    def name(self) -> str:
        """A readable name, such as ``students.unique(email)``."""
        return f"{self.table}.{self.kind}({','.join(self.columns)})"


def _not_null_rules(table: str, *columns: str) -> list[Rule]:
    return [Rule(table, NOT_NULL, (column,)) for column in columns]


def _foreign_key_rule(
    table: str, column: str, parent: str, cascades: bool = False
) -> Rule:
    return Rule(table, FOREIGN_KEY, (column,), parent=parent, cascades=cascades)


_EDGE_KEY = ("course_id", "prereq_course_id")

RULES = (
    *_not_null_rules("students", "first_name", "last_name", "email"),
    *_not_null_rules("instructors", "full_name", "email"),
    *_not_null_rules("courses", "course_code", "title", "credits"),
    *_not_null_rules("terms", "name", "start_date", "end_date"),
    *_not_null_rules("course_offerings", "capacity"),
    *_not_null_rules("schedule_sessions", "start_time", "end_time"),
    Rule("students", PRIMARY_KEY, ("student_id",)),
    Rule("instructors", PRIMARY_KEY, ("instructor_id",)),
    Rule("courses", PRIMARY_KEY, ("course_id",)),
    Rule("terms", PRIMARY_KEY, ("term_id",)),
    Rule("course_offerings", PRIMARY_KEY, ("offering_id",)),
    Rule("schedule_sessions", PRIMARY_KEY, ("session_id",)),
    Rule("enrollments", PRIMARY_KEY, ("enrollment_id",)),
    Rule("course_prerequisites", PRIMARY_KEY, _EDGE_KEY),
    Rule("students", UNIQUE, ("email",)),
    Rule("instructors", UNIQUE, ("email",)),
    Rule("courses", UNIQUE, ("course_code",)),
    Rule("terms", UNIQUE, ("name",)),
    Rule("enrollments", UNIQUE, ("offering_id", "student_id")),
    Rule("courses", DOMAIN, ("credits",), "credits BETWEEN 1 AND 10"),
    Rule("course_offerings", DOMAIN, ("capacity",), "capacity > 0"),
    Rule("schedule_sessions", DOMAIN, ("day_of_week",), "day_of_week BETWEEN 1 AND 7"),
    Rule("enrollments", DOMAIN, ("status",), f"status IN {STATUSES}"),
    Rule("terms", ROW, ("start_date", "end_date"), "start_date < end_date"),
    Rule("schedule_sessions", ROW, ("start_time", "end_time"), "start_time < end_time"),
    Rule("course_prerequisites", ROW, _EDGE_KEY, "course_id <> prereq_course_id"),
    _foreign_key_rule("course_offerings", "course_id", "courses"),
    _foreign_key_rule("course_offerings", "term_id", "terms"),
    _foreign_key_rule("course_offerings", "instructor_id", "instructors"),
    _foreign_key_rule(
        "schedule_sessions", "offering_id", "course_offerings", cascades=True
    ),
    _foreign_key_rule("enrollments", "offering_id", "course_offerings", cascades=True),
    _foreign_key_rule("enrollments", "student_id", "students", cascades=True),
    _foreign_key_rule("course_prerequisites", "course_id", "courses", cascades=True),
    _foreign_key_rule(
        "course_prerequisites", "prereq_course_id", "courses", cascades=True
    ),
)


def get_rules(*kinds: str) -> list[Rule]:
    """Return the rules of the given kinds, in declaration order."""
    return [rule for rule in RULES if rule.kind in kinds]


def dependency_depth(table: str) -> int:
    """Return the length of a table's longest foreign key chain, or 0 if it has no parents."""
    parents = [rule.parent for rule in get_rules(FOREIGN_KEY) if rule.table == table]
    return max((1 + dependency_depth(parent) for parent in parents), default=0)
