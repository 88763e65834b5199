"""Tests for job shuffles, per-task data volume and driver collection. All data is synthetic."""

import re

import pytest
from pyspark.sql.functions import lit, raise_error

from rollbook import (
    integrity,
    latest_release,
    loading,
    open_registry,
    prediction,
    streaming,
    timetable,
)
from rollbook.catalog import JOBS, expected_sql
from rollbook.loading import merging
from rollbook.model.rules import RULES
from rollbook.operators import skew
from rollbook.operators.constraints import IntegrityError, refuse_new_violations
from rollbook.plans import editing
from rollbook.timetable import waitlists
from tests.support import (
    TERMS,
    assert_same_rows,
    changes,
    courses,
    add_row_ids,
    get_physical_plan,
    run_sql,
    settings,
    collect_sorted_rows,
    students,
)


def test_integrity_check_reads_old_tables_only_for_violated_rules(spark, registry):
    enrollments = add_row_ids(
        (1, 1, "enrolled"), (1, 1, "enrolled"), (1, 2, "enrolled")
    )
    df = open_registry(spark, registry(enrollments=enrollments)).enrollments
    before = {
        "enrollments": df.withColumn("status", raise_error("read").cast("string"))
    }
    rules = [rule for rule in RULES if rule.table == "enrollments" and not rule.parent]
    refuse_new_violations(before, {"enrollments": df}, rules)
    duplicates_df = df.withColumn("student_id", lit(1).cast("bigint"))
    with pytest.raises(
        IntegrityError, match=r"^enrollments.unique\(offering_id,student_id\): 1$"
    ):
        refuse_new_violations(before, {"enrollments": duplicates_df}, rules)


@pytest.fixture
def portion_keys(spark, awkward, written, monkeypatch):
    """Run a job with small partitions, verify its output, and return its repartition keys."""

    def run_job(job_name, expected=None):
        monkeypatch.setattr(skew, "ROWS_PER_TASK", 50, raising=False)
        result_df = JOBS[job_name](spark, awkward)
        plans = "".join([*written, get_physical_plan(result_df)])
        assert_same_rows(
            result_df, expected or run_sql(awkward, expected_sql(JOBS[job_name]))
        )
        matches = re.findall(r"partitioning\((.*), \d+\), REPARTITION_BY_NUM", plans)
        return {re.sub(r"#\d+L?| ASC NULLS FIRST", "", keys) for keys in matches}

    return run_job


def test_student_profiles_repartition_by_student(spark, awkward, portion_keys):
    expected = prediction.student_segments(spark, awkward).toArrow()
    assert "student_id" in portion_keys("student_segments", expected)
    profiles_df = prediction.segments._build_student_profiles(
        open_registry(spark, awkward)
    )
    assert "REPARTITION_BY_NUM" in get_physical_plan(profiles_df)


def test_resectioning_steps_do_not_broadcast(spark, registry, written):
    data_dir = registry(
        terms=TERMS,
        courses=courses(1),
        students=students(1),
        course_offerings=[(1, 1, 2, None, 0), (2, 1, 2, None, 5)],
        enrollments=[(1, 1, 1, "enrolled")],
    )
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    moves_df = timetable.resection_students(spark, data_dir)
    assert collect_sorted_rows(moves_df) == [(1, 1, 1, 1, 2, "overfull")]
    step_plans = [plan for plan in written if "alternative_id" in plan]
    assert step_plans and not any("Broadcast" in plan for plan in step_plans)
    assert moves_df.sparkSession is spark
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == threshold


def test_roster_export_repartitions_by_offering_and_writes_without_join(
    portion_keys, written
):
    assert "offering_id" in portion_keys("export_rosters")
    assert "Join" not in written[-1]


def test_merge_matches_only_candidate_records(spark, registry, monkeypatch):
    raw_rows = [
        (1, "course_offerings", f'{{"offering_id": {n}, "capacity": 5}}')
        for n in (2, 1)
    ]
    data_dir = registry(
        course_offerings=[(7, None, None, None, 5)], load_rows=add_row_ids(*raw_rows)
    )
    materialize = merging.materialize
    match_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        if "known_as" in materialized_df.columns:
            match_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(merging, "materialize", materialize_spy)
    merged_df = loading.merge_colleges(spark, data_dir).select(
        "row_id", "outcome", "offering_id"
    )
    assert collect_sorted_rows(merged_df) == [(1, "inserted", 8), (2, "inserted", 9)]
    assert match_counts == [0]


def test_merge_validates_only_existing_rows_related_to_inserted_rows(
    spark, registry, monkeypatch
):
    data_dir = registry(
        students=students(1, 2, 3),
        course_offerings=[(n, None, None, None, 5) for n in (1, 2)],
        enrollments=add_row_ids((1, 1), (1, 1), (2, 2), (2, 404), (None, None)),
        load_rows=add_row_ids(
            (1, "course_offerings", '{"offering_id": 1, "capacity": 5}'),
            (1, "enrollments", '{"enrollment_id": 1, "offering_id": 1}'),
        ),
    )
    row_counts, input_files = [], []

    def record_validation_inputs(before, after, _):
        for tables in (before, after):
            row_counts.append(
                {name: count for name, df in tables.items() if (count := df.count())}
            )
        input_files.extend(after["enrollments"].inputFiles())

    monkeypatch.setattr(editing, "refuse_new_violations", record_validation_inputs)
    loading.merge_colleges(spark, data_dir)
    assert row_counts == [{}, {"course_offerings": 1, "enrollments": 1}]
    assert input_files and not any(data_dir in file for file in input_files)


def test_foreign_key_audit_finds_orphans_without_shuffle(spark, registry):
    data_dir = registry(
        students=students(1), enrollments=[(1, None, 1), (2, None, 9), (3, None, 9)]
    )
    orphans_df = integrity.audit_foreign_keys(spark, data_dir)
    assert "hashpartitioning" not in get_physical_plan(orphans_df)
    assert collect_sorted_rows(orphans_df) == [
        ("enrollments", key, "student_id", 9) for key in "23"
    ]


@pytest.mark.parametrize(
    ("missing", "shuffles"),
    [(10, set()), (30, {"ENSURE_REQUIREMENTS"}), (90, {"REPARTITION_BY_NUM"})],
)
def test_foreign_key_audit_avoids_sort_regardless_of_missing_id_count(
    spark, registry, monkeypatch, missing, shuffles
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    rows = add_row_ids(
        *((None, student_id) for student_id in [None, *range(missing + 1)] * 2)
    )
    data_dir = registry(students=students(0), enrollments=rows)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        orphans_df = integrity.audit_foreign_keys(spark, data_dir)
        plan = get_physical_plan(orphans_df)
        actual = collect_sorted_rows(orphans_df)
    expected = [
        ("enrollments", str(n), "student_id", parent) for n, _, parent in rows if parent
    ]
    assert sorted(actual) == sorted(expected)
    assert "Sort" not in plan
    assert set(re.findall(r"Exchange hashpartitioning\(.*\), (\w+)", plan)) == shuffles


def test_filter_by_ids_splits_skewed_partition_for_large_id_set(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 5_000)
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, id, 0) AS k", "id"
    )
    with settings(spark, skew_join_conf):
        result_df = skew.filter_by_ids(df, spark.range(0, 30_000, 2).toDF("k"))
        assert sorted(r.id for r in result_df.collect()) == [
            n for n in range(30_000) if n % 6 != 3
        ]
    assert "ShuffledHashJoin(skew=true)" in get_physical_plan(result_df)


def test_headcounts_repartition_by_holder(portion_keys):
    assert "holder" in portion_keys("seat_utilization_rollup")


def test_course_flows_repartition_by_student_and_transition(portion_keys):
    transition_keys = "from_course_id, to_course_id, student_id"
    assert {"student_id", transition_keys} <= portion_keys("course_flows")


def test_frequent_course_sets_repartition_by_student_and_term(portion_keys):
    assert "student_id, term_id" in portion_keys("frequent_course_sets")


def test_credit_loads_repartition_by_student(portion_keys):
    assert "student_id" in portion_keys("credit_loads")


def test_waitlist_positions_repartition_by_offering_and_student(portion_keys):
    assert "offering_id, student_id" in portion_keys("waitlist_positions")


def test_waitlist_promotion_compares_only_ended_entries(spark, registry, monkeypatch):
    data_dir = registry(
        terms=TERMS,
        students=students(1, 2, 3, 4),
        course_offerings=[(1, None, 2, None, 1)],
        enrollments=add_row_ids(
            *((1, student_id, "enrolled") for student_id in (1, 2, 3, 4))
        ),
        enrollment_changes=changes(
            (1, 2, "dropped", None, "2025-02-01"), (1, 1, "dropped", None, "2025-02-02")
        ),
    )
    original, row_counts = waitlists.count_earlier, []
    monkeypatch.setattr(
        waitlists,
        "count_earlier",
        lambda df, *a: row_counts.append(df.count()) or original(df, *a),
    )
    df = timetable.promote_waitlists(spark, data_dir).select(
        "student_id", "outcome", "position"
    )
    assert collect_sorted_rows(df) == [
        (1, "seated", None),
        (2, "gave_up", None),
        (3, "promoted", None),
        (4, "waiting", 1),
    ]
    assert row_counts == [2]


def test_shared_student_counts_repartition_by_owner_and_member(
    spark, awkward, portion_keys
):
    expected = JOBS["similar_courses"](spark, awkward).toArrow()
    assert {"owner, member", "owner_2, member"} <= portion_keys(
        "similar_courses", expected
    )


def test_clash_alerts_push_down_status_filter_and_repartition_by_time_slot(
    portion_keys, written
):
    assert "student_id, term_id, day_of_week, _slot" in portion_keys(
        "stream_clash_alerts"
    )
    scans = [plan for plan in written if "enrollment_id" in plan]
    assert scans and all("EqualTo(status,enrolled)" in plan for plan in scans)


def test_upsert_validates_changes_once(spark, registry, output, written):
    change_feed = changes(
        (1, 1, "dropped", None, "2025-02-01"),
        (1, 2, "enrolled", None, None),
        (None, 9, None, None, "2025-02-01"),
    )
    data_dir = registry(
        students=students(1, 2),
        course_offerings=[(1, None, None, None, 5)],
        enrollments=add_row_ids(
            (1, 1, "enrolled"), (1, 1, "completed"), (None, 1, "enrolled")
        ),
        enrollment_changes=change_feed * 2,
    )
    current_df = streaming.stream_upsert_enrollments(spark, data_dir, output)
    assert sum("_has_student" in plan for plan in written) == 1
    assert collect_sorted_rows(current_df.drop("final_grade", "changed_at")) == [
        (1, 1, "dropped", 1),
        (1, 2, "enrolled", 2),
    ]
    invalid_df = latest_release(spark, output)["invalid_changes"].select(
        "change_id", "reasons"
    )
    assert collect_sorted_rows(invalid_df) == [
        (3, "null_offering,unknown_student,bad_status")
    ]
