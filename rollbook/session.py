"""Spark session configuration and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

T = TypeVar("T")

SCALE_SETTINGS = {
    # By default AQE does not split a skewed join partition if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # The JVM won't JIT-compile methods above this size, and parsing a wide dump generates one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The streams accept arbitrarily late changes, so their state must not be limited by heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Even an empty state store would preallocate megabytes of disk; a join has four per partition.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Tracking the state row count for progress metrics costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, use the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("rollbook")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_scale_settings(spark)
    return spark


def apply_scale_settings(spark: SparkSession) -> None:
    """Apply each of `SCALE_SETTINGS` that is not already set on the session.

    These settings prevent slowdowns from skewed keys, wide rows and streaming state. They do not
    affect results or partition sizes.
    """
    for key, value in SCALE_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes, or a negative value if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def create_no_broadcast_session(spark: SparkSession) -> SparkSession:
    """Create a session with the settings of `spark` and automatic broadcast joins disabled.

    Every broadcast join collects its build side to the driver again, which adds up in a loop.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Application-wide settings can't be set at runtime, and already apply to every session.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for prefix in ("spark.sql", "spark.sql.adaptive"):
        session.conf.set(f"{prefix}.autoBroadcastJoinThreshold", "-1")
    return session


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so small ones don't leave the cluster idle.

    Each action inherits the caller's job group, scheduler pool and context variables. Results are
    returned in input order.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
