"""Invariant tests for exam slots and section moves, which can have multiple valid solutions."""

from collections import Counter, defaultdict
from itertools import groupby, permutations, product

import pytest

from rollbook import open_registry, timetable
from tests.support import (
    TERMS,
    assert_same_rows,
    hours_to_seconds,
    add_row_ids,
    collect_rows,
    run_sql,
    collect_sorted_rows,
    students,
)

IS_LATEST_TERM_SQL = "term_id = (SELECT term_id FROM terms ORDER BY start_date DESC, term_id DESC LIMIT 1)"
SEATS_SQL = f"""enrollments JOIN students USING (student_id) JOIN course_offerings USING (offering_id)
            WHERE status = 'enrolled' AND {IS_LATEST_TERM_SQL}"""


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_exams_use_earliest_conflict_free_slot(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    offered_courses_sql = f"SELECT course_id FROM course_offerings NATURAL JOIN courses WHERE {IS_LATEST_TERM_SQL}"
    neighbours = {
        course: set()
        for (course,) in collect_rows(run_sql(input_dir, offered_courses_sql))
    }
    student_courses_sql = f"SELECT list(course_id) FROM {SEATS_SQL} GROUP BY student_id"
    for (student_courses,) in collect_rows(run_sql(input_dir, student_courses_sql)):
        for course_a, course_b in permutations(neighbours.keys() & student_courses, 2):
            neighbours[course_a].add(course_b)

    result = timetable.exam_slots(spark, input_dir).collect()
    slots = {row.course_id: row.slot for row in result}
    assert sorted(row.course_id for row in result) == sorted(neighbours)
    for course, degree, slot in result:
        neighbour_slots = {slots[neighbour] for neighbour in neighbours[course]}
        assert degree == len(neighbours[course])
        assert slot not in neighbour_slots and neighbour_slots >= set(range(1, slot))


def test_exam_slots_are_independent_of_input_partitioning(spark, small):
    db = open_registry(spark, small)
    repartitioned_db = db.with_tables(enrollments=db.enrollments.repartition(3))
    assert_same_rows(
        timetable.exam_slots(spark, repartitioned_db), timetable.exam_slots(spark, db)
    )


class ScheduleSimulator:
    """In-memory model of the latest term's schedule, used to replay section moves."""

    def __init__(self, input_dir):
        sql = f"SELECT offering_id, course_id, capacity FROM course_offerings WHERE {IS_LATEST_TERM_SQL}"
        sections = collect_rows(run_sql(input_dir, sql))
        self.course = {section: course for section, course, _ in sections}
        self.free = Counter(
            {section: max(capacity, 0) for section, _, capacity in sections}
        )
        self.meetings = defaultdict(list)
        self.held = defaultdict(set)
        for _, section, *meeting in collect_rows(
            run_sql(input_dir, "FROM schedule_sessions")
        ):
            self.meetings[section].append(meeting)
        enrollments = run_sql(
            input_dir, f"SELECT DISTINCT student_id, offering_id FROM {SEATS_SQL}"
        )
        for enrollment in collect_rows(enrollments):
            self.take(*enrollment)

    def take(self, student, section):
        self.held[student].add(section)
        self.free[section] -= 1

    def leave(self, student, section):
        self.held[student].remove(section)
        self.free[section] += 1

    def clashes(self, section, other_sections):
        return any(
            a[0] is not None and a[0] == b[0] and a[1] < b[2] and b[1] < a[2]
            for other in other_sections
            for a, b in product(self.meetings[section], self.meetings[other])
        )

    def is_useful(self, student, source, target):
        other_sections = self.held[student] - {source}
        return (
            self.course[source] is not None
            and self.course[source] == self.course[target]
            and target not in self.held[student]
            and self.free[target] > 0
            and not self.clashes(target, other_sections)
            and (self.free[source] < 0 or self.clashes(source, other_sections))
        )


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_resectioning_makes_only_improving_moves_until_none_remain(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    simulator = ScheduleSimulator(input_dir)
    plan = collect_sorted_rows(
        timetable.resection_students(spark, input_dir).drop("course_id", "reason")
    )
    assert plan
    for _, step in groupby(plan, lambda move: move[0]):
        moves = [move[1:] for move in step]
        assert all(simulator.is_useful(*move) for move in moves)
        assert len({student for student, _, _ in moves}) == len(moves)
        for student, source, target in moves:
            simulator.leave(student, source)
            simulator.take(student, target)
            assert simulator.free[target] >= 0
    assert not any(
        simulator.is_useful(student, source, target)
        for student, sections in simulator.held.items()
        for source, target in product(sections, simulator.course)
    )


def test_resectioning_moves_only_excess_students_and_prioritizes_conflicts(
    spark, registry
):
    tables = registry(
        terms=TERMS,
        students=students(1, 2, 3, 4),
        course_offerings=add_row_ids((1, 2, None, 3), (1, 2, None, 9), (2, 2, None, 9)),
        schedule_sessions=add_row_ids(
            (1, 1, hours_to_seconds(9), hours_to_seconds(11)),
            (3, 1, hours_to_seconds(10), hours_to_seconds(12)),
        ),
        enrollments=add_row_ids(
            *((1, n, "enrolled") for n in (1, 2, 3, 4)), (3, 2, "enrolled")
        ),
    )
    assert collect_rows(timetable.resection_students(spark, tables)) == [
        (1, 2, 1, 1, 2, "clash")
    ]


def test_student_with_conflict_gets_last_seat_regardless_of_section_count(
    spark, registry
):
    offerings, sessions, enrollments = (
        [(1, 0, 2, None, 99)],
        [(1, 1, hours_to_seconds(9), hours_to_seconds(11))],
        [],
    )
    for course, section_count in enumerate([16, 17, 48] * 4, start=1):
        capacities = [1, 1, *[0] * (section_count - 2)]
        offerings += [
            (100 * course + n, course, 2, None, c) for n, c in enumerate(capacities)
        ]
        sessions.append((100 * course, 1, hours_to_seconds(10), hours_to_seconds(12)))
        enrollments += [
            (100 * course, course),
            (100 * course, 100 + course),
            (1, course),
        ]
    tables = registry(
        terms=TERMS,
        students=students(*range(200)),
        course_offerings=offerings,
        schedule_sessions=add_row_ids(*sessions),
        enrollments=add_row_ids(
            *((*enrollment, "enrolled") for enrollment in enrollments)
        ),
    )
    assert collect_sorted_rows(timetable.resection_students(spark, tables)) == [
        (1, course, course, 100 * course, 100 * course + 1, "clash")
        for course in range(1, 13)
    ]


def replay_waitlists(input_dir):
    """Yield the expected waitlist outcomes by replaying enrollment events in order."""
    capacity_sql = f"SELECT offering_id, greatest(capacity, 0) FROM course_offerings WHERE {IS_LATEST_TERM_SQL}"
    capacities = dict(collect_rows(run_sql(input_dir, capacity_sql)))
    snapshot_sql = f"""SELECT offering_id, student_id, 'enrolled', NULL FROM {SEATS_SQL}
                 GROUP BY offering_id, student_id ORDER BY min(enrollment_id)"""
    changes_sql = """SELECT offering_id, student_id, status, changed_at
              FROM (SELECT DISTINCT * FROM enrollment_changes) JOIN students USING (student_id)
              ORDER BY changed_at, change_id"""
    queues, latest_outcomes = defaultdict(list), {}
    for sql in (snapshot_sql, changes_sql):
        for offering, student, status, changed_at in collect_rows(
            run_sql(input_dir, sql)
        ):
            queue = queues[offering]
            if status == "enrolled" and student not in queue and offering in capacities:
                queue.append(student)
                latest_outcomes[offering, student] = (
                    "seated" if len(queue) <= capacities[offering] else None,
                    None,
                )
            elif status in ("dropped", "completed") and student in queue:
                if queue.index(student) < capacities[offering] < len(queue):
                    latest_outcomes[offering, queue[capacities[offering]]] = (
                        "promoted",
                        changed_at,
                    )
                queue.remove(student)
    for (offering, student), (outcome, changed_at) in sorted(latest_outcomes.items()):
        in_queue = student in queues[offering]
        if outcome or not in_queue:
            yield offering, student, outcome or "gave_up", changed_at, in_queue, None
        else:
            position = queues[offering].index(student) + 1 - capacities[offering]
            yield offering, student, "waiting", None, False, position


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_waitlists_match_sequential_event_replay(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    expected = list(replay_waitlists(input_dir))
    assert {row[2] for row in expected} == {"seated", "promoted", "gave_up", "waiting"}
    assert (
        collect_sorted_rows(timetable.promote_waitlists(spark, input_dir)) == expected
    )
