"""Test that streaming results are independent of arrival order, batching and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from rollbook import Release, latest_release, open_registry, streaming
from rollbook.catalog import JOBS, expected_sql
from rollbook.streaming import Feed, activity
from rollbook.streaming.keyed_table import KeyedTable
from rollbook.streaming.lookups import LookupCache
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    changes,
    get_physical_plan,
    collect_rows,
    run_sql,
    settings,
    collect_sorted_rows,
)

STREAMS = [name for name in streaming.__all__ if name in JOBS]


def write_change_files(feed_dir, *batches):
    feed_dir.mkdir(exist_ok=True)
    for rows in batches:
        name = f"{len(list(feed_dir.iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table("enrollment_changes", rows), feed_dir / f".{name}"
        )
        (feed_dir / f".{name}").rename(feed_dir / name)


@pytest.fixture(scope="module")
def resumed(spark, awkward, tmp_path_factory):
    """Run every stream on two shuffled files, then resume it on a third with some duplicates."""
    rows = collect_rows(open_registry(spark, awkward).changes)
    random.Random(5).shuffle(rows)

    def run_and_resume(name, work_dir):
        feed = Feed(str(work_dir / "feed"), files_per_batch=1)
        write_change_files(work_dir / "feed", rows[0::3], rows[1::3])
        JOBS[name](spark, awkward, str(work_dir / "output"), feed)
        write_change_files(work_dir / "feed", rows[2::3] + rows[:30])
        return JOBS[name](spark, awkward, str(work_dir / "output"), feed).toArrow()

    with ThreadPoolExecutor(len(STREAMS)) as pool:
        return {
            name: pool.submit(run_and_resume, name, tmp_path_factory.mktemp(name))
            for name in STREAMS
        }


@pytest.mark.parametrize("name", STREAMS)
def test_results_are_independent_of_order_batching_and_restarts(awkward, resumed, name):
    assert_same_rows(resumed[name].result(), run_sql(awkward, expected_sql(JOBS[name])))


def test_replaying_committed_batch_is_idempotent(spark, awkward, output, monkeypatch):
    job = streaming.stream_prerequisite_alerts
    original_commit = Release.commit

    def commit_then_fail(draft):
        original_commit(draft)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Release, "commit", commit_then_fail)
        job(spark, awkward, output)
    assert_same_rows(job(spark, awkward, output), run_sql(awkward, expected_sql(job)))
    assert latest_release(spark, output).number == 1


def test_running_stream_processes_new_files_until_stopped(
    spark, empty, tmp_path, output
):
    first, second = changes(*[(1, 1, "enrolled", None, "2025-01-01 09:00:00")] * 2)
    write_change_files(tmp_path / "feed", [first])
    feed = Feed(str(tmp_path / "feed"), every="100 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streaming.stream_hourly_activity, spark, empty, output, feed
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                write_change_files(tmp_path / "feed", [first, second])
                query.processAllAvailable()
            finally:
                query.stop()
    assert collect_rows(future.result().select("changes")) == [(2,)] * 4


def test_late_event_merges_two_session_windows(spark, empty, tmp_path, output):
    first_event, last_event, late_event = changes(
        (1, 1, "enrolled", None, "2025-01-01 09:00:00"),
        (2, 1, "enrolled", None, "2025-01-01 10:00:00"),
        (1, 1, "dropped", None, "2025-01-01 09:30:00"),
    )

    def process_batches(*batches):
        write_change_files(tmp_path / "feed", *batches)
        feed = Feed(str(tmp_path / "feed"))
        return collect_sorted_rows(
            streaming.stream_registration_visits(spark, empty, output, feed)
        )

    nine_am = datetime(2025, 1, 1, 9)
    ten_am = datetime(2025, 1, 1, 10)
    assert process_batches() == []
    assert process_batches([first_event, last_event]) == [
        (1, nine_am, nine_am, 1, 0),
        (1, ten_am, ten_am, 1, 0),
    ]
    assert process_batches([late_event]) == [(1, nine_am, ten_am, 2, 1)]


@pytest.fixture
def joined_rows(monkeypatch):
    """Record the number of rows each micro-batch adds to the streaming join state."""
    row_counts = []
    original_stop = StreamingQuery.stop

    def record_metrics_and_stop(query):
        operators = (
            op for progress in query.recentProgress for op in progress.stateOperators
        )
        row_counts.extend(
            op.numRowsUpdated for op in operators if "Join" in op.operatorName
        )
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", record_metrics_and_stop)
    return row_counts


def test_drop_events_are_replicated_only_for_hot_keys_and_new_days(
    spark, empty, tmp_path, output, monkeypatch, joined_rows
):
    monkeypatch.setattr(activity, "_BUSY_SEATS", 1, raising=False)
    rows = changes(
        *[(1, 1, "enrolled", None, "2025-01-01 09:00:00")] * 3,
        (1, 1, "dropped", None, "2025-01-01 10:00:00"),
        (2, 1, "dropped", None, "2025-01-02 09:00:00"),
        (3, 1, "dropped", None, "2025-01-05 09:00:00"),
        *[(2, 1, "enrolled", None, "2025-01-01 09:00:00")] * 8,
        (3, 1, "enrolled", None, "2025-01-04 09:00:00"),
        (3, 1, "enrolled", None, "2025-01-05 09:00:00"),
        (3, 1, "dropped", None, "2025-01-09 09:00:00"),
    )
    feed = Feed(str(tmp_path / "feed"))
    for batch in (rows[:6], rows[5:]):
        write_change_files(tmp_path / "feed", batch)
        pairs = streaming.stream_quick_drops(spark, empty, output, feed)
    expected = (
        [(n, 4) for n in (1, 2, 3)]
        + [(n, 5) for n in range(7, 15)]
        + [(15, 6), (16, 6)]
    )
    assert (
        collect_sorted_rows(pairs.select("enroll_change_id", "drop_change_id"))
        == expected
    )
    assert joined_rows == [3 + (8 + 8) + (1 + 1) + (8 + 1), 10 + (8 + 8)]


@pytest.mark.parametrize(
    "at_first", ["no folder", "no files", "no summary", "odd rows"]
)
def test_quick_drops_resume_regardless_of_initial_feed_state(
    spark, empty, tmp_path, output, monkeypatch, at_first
):
    monkeypatch.setattr(activity, "_BUSY_SEATS", 1, raising=False)
    rows = changes(
        *[(1, 1, "enrolled", None, "2025-01-01 09:00:00")] * 4,
        *[(2, 1, "dropped", None, None), (2, 1, "enrolled", None, None)] * 3,
        (None, 1, "enrolled", None, "2025-02-01"),
        (None, 1, "dropped", None, "2025-02-01"),
        (3, 1, "dropped", None, "2025-02-01"),
        (1, 1, None, None, "2025-01-01 09:00:00"),
        (1, 1, "dropped", None, "2025-01-02 09:00:00"),
    )
    feed = Feed(str(tmp_path / "feed"))
    if at_first != "no folder":
        write_change_files(
            tmp_path / "feed", *([] if at_first == "no files" else [rows[:-1]])
        )
    with monkeypatch.context() as patch:
        if at_first == "no summary":
            patch.setattr(Feed, "backlog_summary", lambda *_: {}, raising=False)
        assert streaming.stream_quick_drops(spark, empty, output, feed).isEmpty()
    write_change_files(tmp_path / "feed", rows)
    pairs = streaming.stream_quick_drops(spark, empty, output, feed)
    assert [row[:2] for row in collect_sorted_rows(pairs)] == [
        (n, 15) for n in (1, 2, 3, 4)
    ]


@pytest.mark.parametrize("option", ["allowFAllocate", "trackTotalNumberOfRows"])
def test_expensive_rocksdb_options_are_disabled_unless_configured(spark, empty, option):
    key = f"spark.sql.streaming.stateStore.rocksdb.{option}"
    open_registry(spark, empty)
    assert spark.conf.get(key, None) == "false"
    with settings(spark, {key: "true"}):
        open_registry(spark, empty)
        assert spark.conf.get(key) == "true"


def test_keyed_table_reads_are_consistent_across_compaction(spark, output):
    table = KeyedTable("scores", ["k"], max_parts=2)
    release, expected = latest_release(spark, output), {}
    for batch in [{1: 1, 2: 2}, {2: None, 3: 3}, {1: 9}, {2: 5, 3: None}]:
        batch_df = spark.createDataFrame(list(batch.items()), "k int, v int")
        release = table.upsert(
            release, batch_df.dropna(), deleted=batch_df.filter("v IS NULL")
        ).commit()
        expected = {key: value for key, value in (expected | batch).items() if value}
        assert collect_sorted_rows(table.read(release)) == sorted(expected.items())
        assert len(release.paths("scores")) <= 2


@pytest.mark.parametrize("newest_by", [["at"], ["_release"]])
def test_upserts_too_large_to_broadcast_are_merged_in_one_pass(
    spark, output, newest_by
):
    table = KeyedTable("scores", ["k"], newest_by)
    release = latest_release(spark, output)
    for batch in [
        [
            ("a", 1, None),
            ("b", 2, 5),
            ("c", 3, 1),
            ("z", 4, None),
            ("e", 5, 1),
            ("f", None, 1),
        ],
        [
            (None, 1, 1),
            ("late", 2, 4),
            ("gone", 3, 2),
            ("d", 4, None),
            ("g", 6, 2),
            ("h", None, 2),
        ],
        [],
        [("late", 6, 1), ("i", 7, None), ("j", None, 3)],
    ]:
        batch_df = spark.createDataFrame(batch, "v string, k int, at int")
        upserts_df = batch_df.filter("v IS DISTINCT FROM 'gone'")
        deletes_df = batch_df.filter("v = 'gone'")
        release = table.upsert(release, upserts_df, deleted=deletes_df).commit()
    broadcast_result = table.read(release)
    assert "FullOuter" not in get_physical_plan(broadcast_result)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        single_pass_result = table.read(release)
        assert get_physical_plan(single_pass_result).count("FileScan") == 2
        assert_same_rows(single_pass_result, broadcast_result)


def get_bytes_read(spark) -> int:
    """Return the total bytes the application has read across all Hadoop file systems."""
    statistics = getattr(
        spark._jvm, "org.apache.hadoop.fs.FileSystem"
    ).getAllStatistics()
    return sum(fs_stats.getBytesRead() for fs_stats in statistics)


def test_small_batch_scans_only_a_fraction_of_large_tables(spark, output):
    large_df = spark.range(1_500_000).selectExpr(
        "id AS enrollment_id", "xxhash64(id) AS student_id"
    )
    batch_df = large_df.limit(10).select("student_id")
    keyed_table = KeyedTable("keyed", ["student_id"])
    lookup_cache = LookupCache()
    release = keyed_table.upsert(latest_release(spark, output), large_df).publish(
        {"enrollments": large_df}
    )

    def lookup_enrollments():
        db = open_registry(spark, output)
        return lookup_cache.narrowed(
            db, batch_df, "student_id", "enrollments"
        ).enrollments

    def measure_scan(df):
        bytes_before = get_bytes_read(spark)
        return (
            df.selectExpr("sum(enrollment_id)").first()[0],
            get_bytes_read(spark) - bytes_before,
        )

    lookup_enrollments()
    with settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        _, full_scan_bytes = measure_scan(
            keyed_table.read(release).filter("student_id % 2 = 0")
        )
        for df in (lookup_enrollments(), keyed_table.read(release, among=batch_df)):
            id_sum, bytes_read = measure_scan(df)
            assert id_sum == 45 and 0 < bytes_read < full_scan_bytes / 4

    release.publish({"enrollments": large_df.limit(3)})
    assert lookup_enrollments().count() == 3
