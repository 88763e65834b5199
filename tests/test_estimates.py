"""Check the error bounds of approximation and sampling jobs against exact results."""

import math
from collections import defaultdict
from statistics import mean

import pytest

from rollbook import analytics, latest_release, open_registry
from tests.support import assert_same_rows, collect_rows, run_sql

ENROLLMENT_OFFERING_JOIN = "enrollments JOIN course_offerings USING (offering_id)"
IS_ACTIVE_SQL = "status IN ('enrolled', 'completed')"
IS_GRADED_SQL = "status = 'completed' AND final_grade IS NOT NULL"


@pytest.fixture(params=["medium", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_students_is_within_five_percent(spark, folder, output):
    students_by_period = defaultdict(list)
    sql = f"""SELECT name, year(start_date)::TEXT, student_id
              FROM {ENROLLMENT_OFFERING_JOIN} JOIN terms USING (term_id)
              WHERE {IS_ACTIVE_SQL} AND student_id IS NOT NULL"""
    for term, year, student_id in collect_rows(run_sql(folder, sql)):
        for period in (("term", term), ("year", year), ("all", "*")):
            students_by_period[period].append(student_id)

    estimates = analytics.approx_distinct_students(spark, folder, output).collect()
    assert sorted((row.level, row.period) for row in estimates) == sorted(
        students_by_period
    )
    for row in estimates:
        student_ids = students_by_period[row.level, row.period]
        assert row.enrollment_rows == len(student_ids)
        assert abs(row.approx_students - len(set(student_ids))) <= max(
            2, 0.05 * len(set(student_ids))
        )
    sketches = latest_release(spark, output)["student_sketches"].collect()
    assert max(len(row.students) for row in sketches) < 17_000


def test_approx_quantiles_are_observed_grades_within_rank_tolerance(spark, folder):
    sql = f"""SELECT term_id, list(final_grade) FROM {ENROLLMENT_OFFERING_JOIN} JOIN terms USING (term_id)
              WHERE {IS_GRADED_SQL} GROUP BY term_id"""
    grades_by_term = dict(collect_rows(run_sql(folder, sql)))
    quantiles = analytics.approx_grade_quantiles(spark, folder).collect()
    assert len(quantiles) == 7 * len(grades_by_term)
    for term_id, pct, graded_count, grade in quantiles:
        assert (
            graded_count == len(grades_by_term[term_id])
            and grade in grades_by_term[term_id]
        )
        assert (
            100 * sum(other < grade for other in grades_by_term[term_id])
            <= (pct + 1) * graded_count
        )
        assert (
            100 * sum(other <= grade for other in grades_by_term[term_id])
            >= (pct - 1) * graded_count
        )


def test_similar_courses_has_full_precision_and_high_recall(spark, folder):
    sql = f"""
        WITH taken AS (
            SELECT DISTINCT course_id, student_id
            FROM {ENROLLMENT_OFFERING_JOIN} JOIN students USING (student_id) JOIN courses USING (course_id)
            WHERE {IS_ACTIVE_SQL}
        ), sized AS (SELECT *, count(*) OVER (PARTITION BY course_id) AS n FROM taken)
        SELECT a.course_id, b.course_id, count(*), count(*) / (a.n + b.n - count(*)) AS similarity
        FROM sized a JOIN sized b USING (student_id) WHERE a.course_id < b.course_id
        GROUP BY a.course_id, b.course_id, a.n, b.n HAVING similarity >= 0.4"""
    expected = set(collect_rows(run_sql(folder, sql)))
    actual = set(collect_rows(analytics.similar_courses(spark, folder)))
    assert actual <= expected
    assert len(actual) >= 0.97 * len(expected) > 0


def get_graded_ids(input_dir):
    sql = f"""SELECT course_id, list(enrollment_id ORDER BY enrollment_id)
              FROM {ENROLLMENT_OFFERING_JOIN} JOIN courses USING (course_id) WHERE {IS_GRADED_SQL} GROUP BY course_id"""
    return dict(collect_rows(run_sql(input_dir, sql)))


def test_audit_sample_selects_five_percent_of_each_course(spark, folder):
    ids_by_course = get_graded_ids(folder)
    sampled_rows = analytics.grade_audit_sample(spark, folder).collect()
    assert sorted(
        (row.course_id, row.draw, row.population) for row in sampled_rows
    ) == sorted(
        (course_id, draw + 1, len(ids))
        for course_id, ids in ids_by_course.items()
        for draw in range(math.ceil(len(ids) / 20))
    )
    assert len({row.enrollment_id for row in sampled_rows}) == len(sampled_rows)
    assert all(
        row.enrollment_id in ids_by_course[row.course_id] for row in sampled_rows
    )


def test_audit_sample_is_unbiased_and_deterministic(spark, medium):
    ids_by_course = get_graded_ids(medium)
    sample_df = analytics.grade_audit_sample(spark, medium)
    sampled_rows = sample_df.collect()
    ranks = [
        (ids_by_course[r.course_id].index(r.enrollment_id) + 0.5) / r.population
        for r in sampled_rows
    ]
    assert len(ranks) > 1000 and 0.45 < mean(ranks) < 0.55

    db = open_registry(spark, medium)
    repartitioned_db = db.with_tables(enrollments=db.enrollments.repartition(5))
    assert_same_rows(analytics.grade_audit_sample(spark, repartitioned_db), sample_df)
    assert set(analytics.grade_audit_sample(spark, db, seed=1).collect()) != set(
        sampled_rows
    )
