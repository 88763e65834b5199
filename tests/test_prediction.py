"""Tests for the prediction models, evaluated on the latest term as a holdout set."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from rollbook import latest_release, open_registry, prediction
from rollbook.plans.terms import get_offerings_with_term, get_reporting_term
from rollbook.session import run_concurrently
from rollbook.sources.scratch import materialize
from tests.support import (
    TERMS,
    assert_same_rows,
    courses,
    add_row_ids,
    collect_rows,
    run_sql,
    students,
)

FEATURES = ["avg_grade", "drop_share", "course_load"]

LATEST_TERM_SQL = "(FROM terms ORDER BY start_date DESC, term_id DESC LIMIT 1)"
ENROLLMENTS_SQL = """enrollments JOIN students USING (student_id) JOIN course_offerings USING (offering_id)
              JOIN terms USING (term_id)"""
CURRENT_ENROLLMENTS_SQL = f"{ENROLLMENTS_SQL} JOIN courses USING (course_id) SEMI JOIN {LATEST_TERM_SQL} USING (term_id)"
IS_VALID_STATUS_SQL = "status IN ('enrolled', 'completed', 'dropped')"

# All model output columns except the last (the prediction) can be computed exactly in SQL.
GROUND_TRUTH_SQL = {
    prediction.predict_drop_risk: f"""
        SELECT enrollment_id, status = 'dropped' AS dropped FROM {CURRENT_ENROLLMENTS_SQL} WHERE {IS_VALID_STATUS_SQL}""",
    prediction.predict_final_grade: f"""
        SELECT enrollment_id, if(status = 'completed', final_grade, NULL) AS actual_grade
        FROM {CURRENT_ENROLLMENTS_SQL} WHERE status IN ('enrolled', 'completed')""",
    prediction.forecast_course_demand: f"""
        SELECT course_id,
               count(DISTINCT t.term_id) FILTER (t.start_date < latest.start_date) AS history_terms,
               count(enrollment_id) FILTER (t.term_id = latest.term_id) AS actual
        FROM course_offerings JOIN terms t USING (term_id) JOIN courses USING (course_id)
        LEFT JOIN enrollments USING (offering_id), {LATEST_TERM_SQL} latest
        GROUP BY course_id HAVING bool_or(t.term_id = latest.term_id)""",
    prediction.student_segments: f"""
        SELECT student_id, avg(final_grade) FILTER (status = 'completed') AS avg_grade,
               avg((status = 'dropped')::INT) AS drop_share,
               count(*) / count(DISTINCT term_id) AS course_load
        FROM {ENROLLMENTS_SQL} WHERE {IS_VALID_STATUS_SQL} GROUP BY student_id HAVING avg_grade IS NOT NULL""",
}


@pytest.mark.parametrize("job", GROUND_TRUTH_SQL)
def test_edge_cases_match_ground_truth_and_have_finite_predictions(spark, awkward, job):
    result = job(spark, awkward).toArrow()
    *ground_truth_cols, prediction_col = result.column_names
    assert_same_rows(
        result.select(ground_truth_cols), run_sql(awkward, GROUND_TRUTH_SQL[job])
    )
    assert all(0 <= value < np.inf for value in result[prediction_col].to_pylist())


def test_drop_risk_meets_auc_threshold_and_is_calibrated(spark, medium):
    scored = prediction.predict_drop_risk(spark, medium).toPandas()
    positives = scored.dropped.sum()
    negatives = (~scored.dropped).sum()
    u_statistic = (
        scored.risk.rank()[scored.dropped].sum() - positives * (positives + 1) / 2
    )
    assert u_statistic / (positives * negatives) >= 0.62
    assert abs(scored.risk.mean() - scored.dropped.mean()) <= 0.05
    assert scored.risk.between(0, 1).all()


def test_predicted_grades_outperform_mean_baseline(spark, medium, output):
    scored = prediction.predict_final_grade(spark, medium, output).toPandas()
    assert scored.predicted_grade.between(0, 100).all()
    labeled = scored.dropna().astype(float)
    rmse = np.sqrt(((labeled.predicted_grade - labeled.actual_grade) ** 2).mean())
    assert rmse <= 0.85 * labeled.actual_grade.std()
    assert "grade_model" in latest_release(spark, output).notes


def test_forecast_halves_mae_of_mean_baseline(spark, medium):
    forecasts = prediction.forecast_course_demand(spark, medium).toPandas()
    assert np.isfinite(forecasts.forecast).all() and (forecasts.forecast >= 0).all()
    with_history = forecasts[forecasts.history_terms > 0]
    baseline_mae = (with_history.actual - with_history.actual.mean()).abs().mean()
    assert (
        with_history.actual - with_history.forecast
    ).abs().mean() <= baseline_mae / 2


@pytest.mark.parametrize(("tables", "recall"), [("medium", 0.5), ("awkward", 0)])
def test_recommends_top_unseen_courses_and_meets_recall_threshold(
    spark, request, tables, recall
):
    input_dir = request.getfixturevalue(tables)
    term = get_reporting_term(open_registry(spark, input_dir))
    history = defaultdict(set)
    holdout = set()
    offered = set()
    sql = """SELECT DISTINCT student_id, course_id, term_id, start_date
             FROM course_offerings JOIN terms USING (term_id) JOIN courses USING (course_id)
             LEFT JOIN (FROM enrollments JOIN students USING (student_id)
                        WHERE status IN ('enrolled', 'completed')) USING (offering_id)"""
    for student, course, term_id, start_date in collect_rows(run_sql(input_dir, sql)):
        if term_id == term.term_id:
            offered.add(course)
            holdout.add((student, course))
        elif start_date < term.start_date and student is not None:
            history[student].add(course)
    candidates = offered & set().union(*history.values())

    recommendations = defaultdict(list)
    for row in (
        prediction.recommend_courses(spark, input_dir).orderBy("position").collect()
    ):
        recommendations[row.student_id].append(row)
    assert recommendations.keys() <= history.keys()
    for student, past_courses in history.items():
        rows = recommendations[student]
        assert [row.position for row in rows] == list(
            range(1, min(5, len(candidates - past_courses)) + 1)
        )
        assert len(
            {row.course_id for row in rows} & (candidates - past_courses)
        ) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
    relevant = {
        (s, c)
        for s, c in holdout
        if s in history and c in candidates and c not in history[s]
    }
    hits = relevant & {
        (row.student_id, row.course_id)
        for rows in recommendations.values()
        for row in rows
    }
    assert len(hits) >= recall * len(relevant)


@pytest.mark.parametrize(
    ("job", "observed"),
    [
        (prediction.predict_drop_risk, "dropped"),
        (prediction.predict_final_grade, "actual_grade"),
        (prediction.forecast_course_demand, "actual"),
        (prediction.recommend_courses, ""),
    ],
)
def test_no_data_leakage_from_latest_term(spark, small, job, observed):
    db = open_registry(spark, small)
    holdout_offerings = get_offerings_with_term(db).where(
        col("start_date") >= get_reporting_term(db).start_date
    )
    extra_enrollments = db.enrollments.join(
        holdout_offerings, "offering_id", "left_semi"
    ).withColumns(
        {
            "enrollment_id": -col("enrollment_id"),
            "status": expr("IF(enrollment_id % 2 = 0, 'dropped', 'completed')"),
            "final_grade": lit(1).cast("decimal(5,2)"),
        }
    )
    modified_db = db.with_tables(
        enrollments=materialize(db.enrollments.unionByName(extra_enrollments))
    )
    before, after = run_concurrently(
        spark,
        [
            lambda t=tables: collect_rows(job(spark, t).drop(observed))
            for tables in (db, modified_db)
        ],
    )
    assert sorted(before) == sorted(row for row in after if row[0] > 0)


@pytest.mark.parametrize("history", [[], [(1, 1, "completed", 500)]])
def test_models_handle_little_or_no_history(spark, registry, history):
    tables = registry(
        terms=TERMS,
        students=students(1, 2),
        courses=courses(1, 2),
        course_offerings=add_row_ids((1, 1, None, 5), (2, 2, None, 5)),
        enrollments=add_row_ids((2, 2, "enrolled"), *history),
    )
    assert 0 < prediction.predict_drop_risk(spark, tables).first().risk < 1
    assert (
        0
        <= prediction.predict_final_grade(spark, tables).first().predicted_grade
        <= 100
    )
    assert prediction.forecast_course_demand(spark, tables).first().forecast >= 0
    assert prediction.student_segments(spark, tables).count() == len(history)


def test_segments_are_compact_converged_and_deterministic(spark, medium, output):
    segments_df = prediction.student_segments(spark, medium, output)
    segments_pdf = segments_df.toPandas()
    points = segments_pdf[FEATURES] / segments_pdf[FEATURES].std()
    centroids = points.groupby(segments_pdf.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.97
    inertia = squared_distances[segments_pdf.index, segments_pdf.segment].sum()
    assert inertia <= 0.45 * ((points - points.mean()) ** 2).to_numpy().sum()

    means = latest_release(spark, output)["segment_means"].orderBy("segment").toPandas()
    assert np.allclose(
        means[FEATURES], segments_pdf.groupby("segment")[FEATURES].mean()
    )
    db = open_registry(spark, medium)
    repartitioned_db = db.with_tables(enrollments=db.enrollments.repartition(5))
    assert_same_rows(prediction.student_segments(spark, repartitioned_db), segments_df)


def test_segmentation_raises_when_not_converged(spark, small):
    with pytest.raises(RuntimeError, match="has not converged"):
        prediction.student_segments(spark, small, max_iterations=1, restarts=1)
