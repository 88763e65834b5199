"""Generate a small random registry in which almost every row is an edge case.

All names, addresses and malformed payloads are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta

from rollbook.model.tables import STORED_TABLES

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

TEXTS = [
    *(
        "",
        " ",
        "Ann",
        "ann",
        " Ann ",
        "NULL",
        "null",
        "*",
        "#",
        "\\N",
        "a\\",
        '\\"',
        '"',
        '""',
    ),
    *(
        "O'Neil, Jr.",
        'the "Kid"',
        "two\nlines",
        "two\r\nlines",
        "tail\r",
        "\ttab",
        "\ufeffmark",
    ),
    *("Zoë", "Zoe\u0308", "Иван", "\uffee", "\U0001f600", "a/b=c%20"),
]
STATUSES = (
    ["enrolled"] * 8
    + ["completed"] * 8
    + ["dropped"] * 3
    + [None, "", "Enrolled", "done "]
)
GRADES = [
    None,
    None,
    "-999.99",
    "-0.01",
    "0",
    "45.5",
    "59.99",
    "60",
    "70",
    "89.99",
    "90",
    "999.99",
]
TIMES = [
    0,
    1,
    1799,
    1800,
    3599,
    3600,
    32400,
    34200,
    36000,
    37800,
    39600,
    43200,
    86399,
    86400,
]

_VALID_VALUES = {
    "credits": [1, 10, " 3 ", "+4"],
    "capacity": [1, "0030"],
    "day_of_week": [1, 7, None],
    "start_time": ["00:00", "09:30:15"],
    "end_time": ["24:00", " 10:00:00"],
    "start_date": ["2024-02-29", "2023-09-01"],
    "end_date": ["2024-06-01"],
    "created_at": ["2024-03-10 02:30:00", None],
    "status": ["enrolled", "enrolled", "completed", "dropped", None],
    "final_grade": ["59.995", "-0.004", 71.25, 88, None],
}
_EDGE_CASE_VALUES = [
    *(
        None,
        "",
        " ",
        "x",
        0,
        1,
        2,
        "002",
        -1,
        11,
        99,
        True,
        "1.0",
        "1e1",
        "1 1",
        "\t1",
        "1\n",
    ),
    *(
        "\u0661",
        2**31,
        2**63,
        "999.995",
        "999.994",
        ".5",
        "5.",
        "2023-02-29",
        "2024-2-1",
    ),
    *(
        "2020-01-01",
        "24:01",
        "9:00",
        "10:60",
        "2024-01-01T10:00:00",
        "2024-01-01 24:00:00",
    ),
]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    '[{"term_id":1}]',
    '{"a": ',
    "{} x",
    "{}{}",
    "{'a': 1}",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all declared tables, ensuring only unique ids and non-null required columns."""
    rng = random.Random(seed)
    pick = rng.choice

    def generate_ids(count: int) -> list[int]:
        return [*rng.sample(range(-count // 2, 2 * count), count - 1), 2**40 + count]

    def random_fk(ids: list) -> object:
        return pick(ids) if rng.random() < 0.9 else pick([None, 777_777])

    def random_timestamp() -> datetime:
        day_offset = pick([0, 0, 1, 13, 14, 15])
        return datetime(2025, 3, 1) + timedelta(
            day_offset, minutes=pick([0, 0, 15, 30, 61, 1439])
        )

    students, instructors, courses, terms, offerings = map(
        generate_ids, (24, 6, 14, 5, 48)
    )
    codes = [f"{pick(['CS', 'cs', 'MATH', ''])}{n}" for n in range(11)]
    codes += ["", "\uffee", "\U0001f600"]
    term_names = rng.sample(TEXTS, len(terms))
    start_dates = [date(2025, 3, 1) - timedelta(days) for days in (0, 0, 30, 200, 400)]
    skewed_terms = [*terms, *[max(terms[:2])] * 4]
    emails = [
        pad + name
        for name in ("a@x", "A@x", "b@x", "é@x", "É@x")
        for pad in ("", " ", "\t")
    ]
    emails += [f"{n}@x" for n in range(len(students))]
    enrollment_keys = [(random_fk(offerings), random_fk(students)) for _ in range(330)]
    bounds = [*students, *students, None, LONG_MIN, LONG_MAX]
    changes = [
        (
            n,
            *pick(
                enrollment_keys[:70]
                + [(random_fk(offerings), random_fk(students))] * 25
            ),
            pick(STATUSES),
        )
        + (
            pick(GRADES[:5]) if n % 2 else pick(GRADES),
            random_timestamp(),
            random_timestamp(),
        )
        for n in generate_ids(300)
    ]
    plans = [
        (
            n,
            pick([*term_names, None, "?"]),
            pick([*codes, None, "?"]),
            pick([None, 0, -1, 5, 9]),
        )
        + (
            pick([None, [], rng.choices([*codes, None], k=3)]),
            pick(bounds),
            pick(bounds),
        )
        + (pick(STATUSES), pick(GRADES))
        for n in generate_ids(90)
    ]
    deletable_ids = (students, offerings, courses, instructors, terms)
    requests = [
        (n, *(random_fk(ids) if rng.random() < 0.5 else None for ids in deletable_ids))
        + (random_timestamp(), pick(TEXTS))
        for n in generate_ids(16)
    ]
    edges = {(random_fk(courses) or 0, random_fk(courses) or 0) for _ in range(18)}
    return {
        "students": [
            (
                n,
                pick(TEXTS),
                pick(TEXTS),
                email,
                pick([None, "2024-12-31 23:59:59", "2025-01-01"]),
            )
            for n, email in zip(students, emails, strict=False)
        ],
        "instructors": [(n, pick(TEXTS[:5]), f"{n}@staff") for n in instructors],
        "courses": [
            (n, code, pick(TEXTS), pick([-1, 0, 1, 3, 3, 4, 10, 11, INT_MAX]))
            for n, code in zip(courses, codes, strict=True)
        ],
        "terms": [
            (n, name, start, start + timedelta(pick([-1, 0, 30, 100])))
            for n, name, start in zip(terms, term_names, start_dates, strict=True)
        ],
        "course_offerings": [
            (
                n,
                random_fk(courses[3:]),
                random_fk(skewed_terms),
                random_fk(instructors[1:]),
            )
            + (pick([INT_MIN, 0, 1, 2, 3, 4, 6, 9, INT_MAX]),)
            for n in offerings
        ],
        "schedule_sessions": [
            (n, random_fk(offerings), pick([None, 0, 8, 1, 1, 2, 2, 7]))
            + tuple(sorted(rng.choices(TIMES, k=2), reverse=rng.random() < 0.15))
            for n in generate_ids(80)
        ],
        "enrollments": [
            (n, *pick(enrollment_keys), pick(STATUSES), pick(GRADES))
            for n in generate_ids(600)
        ],
        "course_prerequisites": sorted(edges),
        "enrollment_changes": changes + rng.choices(changes, k=40),
        "term_plans": plans + rng.choices(plans, k=10),
        "delete_requests": requests + rng.choices(requests, k=4),
        "load_rows": _generate_dumps(rng),
        "catalogue_rows": [
            (
                n,
                n % 2,
                pick(["courses"] * 9 + ["terms"]),
                _generate_course_record(rng, codes),
            )
            for n in range(-9, 40)
        ],
    }


def _generate_course_record(rng: random.Random, stored_codes: list[str]) -> str:
    record = {
        "course_code": rng.choice(
            [*stored_codes[::2], "1@x", "2@x", "new", "New", None]
        ),
        "title": rng.choice([*TEXTS, None]),
        "credits": rng.choice([0, 1, 4, "10", 11, "x", None]),
    }
    return json.dumps(record)


def _generate_dumps(rng: random.Random) -> list[tuple]:
    """Generate six dumps of five records per table, ranging from valid to heavily corrupted."""
    rows = []
    for load_id, error_rate in enumerate([0, 0, 0.01, 0.05, 0.15, 0.4]):
        for table in STORED_TABLES.values():
            for record_id in range(1, 6):
                record = {
                    column: _generate_valid_value(rng, column, record_id)
                    for column in table.columns
                }
                for column in table.columns:
                    if rng.random() < error_rate:
                        record[column] = rng.choice(_EDGE_CASE_VALUES)
                    if rng.random() < (
                        0.3 if column == "created_at" else error_rate / 3
                    ):
                        del record[column]
                rows += [(load_id, table.name, json.dumps(record))] * (
                    1 + (rng.random() < error_rate)
                )
        if error_rate > 0.1:
            rows += [(load_id, "terms", payload) for payload in _MALFORMED_PAYLOADS]
            rows += [
                (load_id, "Terms", "{}"),
                (load_id, "terms", ' {"Name": "x", "y": [{}]} '),
            ]
    rng.shuffle(rows)
    return [(row_id, *row) for row_id, row in enumerate(rows, start=-5)]


def _generate_valid_value(rng: random.Random, column: str, record_id: int) -> object:
    if column == "prereq_course_id":
        return record_id % 5 + 1
    if column.endswith("_id"):
        return record_id
    return rng.choice(
        _VALID_VALUES.get(column)
        or [f"{record_id}@x", f"{rng.choice(TEXTS)}{record_id}"]
    )
