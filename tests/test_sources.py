"""Tests for reading registries, publishing releases and checkpointing intermediate results."""

from datetime import datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from rollbook import latest_release, open_registry
from rollbook.session import run_concurrently
from rollbook.sources.scratch import (
    materialize,
    materialized,
    get_checkpoint_dir,
    staged,
    replace_checkpoint,
)
from tests.support import TERMS, collect_sorted_rows


def test_tables_are_replaced_appended_or_carried_over(spark, output):
    first = latest_release(spark, output).publish(
        {name: spark.range(1) for name in "abc"}
    )
    first.publish({"a": spark.range(5, 6)}, append={"b": spark.range(1, 2)})
    latest = latest_release(spark, output)
    assert [collect_sorted_rows(latest[name]) for name in "abc"] == [
        [(5,)],
        [(0,), (1,)],
        [(0,)],
    ]
    assert collect_sorted_rows(first["a"]) == [(0,)]


def test_append_rejects_schema_mismatch(spark, output):
    release = latest_release(spark, output).publish({"a": spark.range(1)})
    with pytest.raises(ValueError, match="must have its columns"):
        release.publish(append={"a": spark.range(1).selectExpr("*", "'x' AS extra")})


def test_log_is_retained_until_its_table_is_reloaded(spark, output):
    df = spark.range(1)
    release = latest_release(spark, output).publish(
        {"a": df, "log": df}, logs={"log": ["a"]}
    )
    assert "log" in release.draft({"a": df}, continued=["a"]).draft(append={"a": df})
    assert "log" not in release.draft({"a": df})


def test_materialized_loop_cleans_up_intermediate_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())

    @materialized
    def increment_ids(df):
        for _ in range(4):
            df = replace_checkpoint(df, df.selectExpr("id + 1 AS id"))
            assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
        return run_concurrently(spark, [partial(materialize, df)] * 2)[0]

    assert collect_sorted_rows(increment_ids(spark.range(1))) == [(4,)]
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1


def test_failed_write_publishes_nothing(spark, output):
    release = latest_release(spark, output).publish({"a": spark.range(1)})
    failing_df = spark.range(1).selectExpr("int(raise_error('stopped')) AS id")
    with pytest.raises(PySparkException):
        release.publish({"a": spark.range(9), "b": failing_df})
    assert latest_release(spark, output) == release


def test_conflicting_publish_is_rejected(spark, output):
    base = latest_release(spark, output)
    base.publish(notes={"winner": "first"})
    with pytest.raises(FileExistsError):
        base.publish(notes={"winner": "second"})
    assert latest_release(spark, output).notes == {"winner": "first"}


def test_latest_release_returns_highest_release_number(spark, output):
    for number in range(1, 12):
        latest_release(spark, output).publish()
        assert latest_release(spark, output).number == number


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    def get_input_files(df):
        return [Path(file.removeprefix("file://")) for file in df.inputFiles()]

    materialized_files = get_input_files(materialize(spark.range(3)))
    with staged(spark, spark.range(3)) as df:
        staged_files = get_input_files(df)
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        file.is_relative_to(checkpoint_dir)
        for file in materialized_files + staged_files
    )
    assert {file.exists() for file in materialized_files} == {True}
    assert {file.exists() for file in staged_files} == {False}


def test_csv_database_export_is_read_with_declared_schema(spark, tmp_path):
    # The personal data and malformed files are synthetic.
    (tmp_path / "students.csv").write_text(
        "student_id,first_name,last_name,email,created_at\n"
        '1,"","O""Neil,\nJr.", a@x ,2024-03-10 02:30:00.25\n'
        "2,\\N,NULL,b@x,\n"
    )
    sessions_csv = "session_id,offering_id,day_of_week,start_time,end_time\n1,,2,09:30:00,24:00:00\n"
    (tmp_path / "schedule_sessions.csv").write_text(sessions_csv)
    (tmp_path / "course_prerequisites.csv").write_text(
        "course_id,prereq_course_id\n1,two\n"
    )
    (tmp_path / "instructors.csv").write_text(
        "instructor_id,email,full_name\n1,a@x,Kim\n"
    )

    db = open_registry(spark, tmp_path)
    assert collect_sorted_rows(db.students) == [
        (1, "", 'O"Neil,\nJr.', " a@x ", datetime(2024, 3, 10, 2, 30, 0, 250_000)),
        (2, "\\N", "NULL", "b@x", None),
    ]
    assert collect_sorted_rows(db.sessions) == [(1, None, 2, 34200, 86400)]
    with pytest.raises(PySparkException, match="bad value for prereq_course_id: two"):
        db.prerequisites.collect()
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        db.instructors.collect()
    with pytest.raises(FileNotFoundError, match="no table terms"):
        db["terms"]


def test_tables_can_be_queried_in_sql(spark, registry):
    open_registry(spark, registry(terms=TERMS)).create_views()
    assert collect_sorted_rows(spark.sql("SELECT name FROM terms")) == [
        ("Autumn",),
        ("Spring",),
    ]


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
