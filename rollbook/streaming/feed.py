"""Streaming reads of the change feed and exactly-once writes to sinks."""

import json
import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rollbook.model.tables import RAW_INPUTS
from rollbook.sources import filesystem
from rollbook.sources.registry import Source, open_registry
from rollbook.sources.releases import Release, latest_release
from rollbook.sources.scratch import staged

_CHANGES = RAW_INPUTS["enrollment_changes"]


@dataclass(frozen=True)
class Feed:
    """The source path, rate limit and trigger for a change feed stream.

    Attributes:
        path: A Parquet file or landing directory. Defaults to the registry's
            ``enrollment_changes``.
        files_per_batch: The maximum number of files per micro-batch. Defaults to all new files.
        every: A trigger interval, such as ``"30 seconds"``, at which to poll until stopped.
            If unset, the stream processes the available files and terminates.
    """

    path: str | None = None
    files_per_batch: int | None = None
    every: str | None = None

    def deliveries(self, spark: SparkSession, source: Source) -> DataFrame:
        """Read the feed as a streaming DataFrame, including duplicates."""
        reader = spark.readStream.schema(_CHANGES.ddl)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # A literal streaming source path must be a directory, but a glob can match a single file.
        parent_dir, basename = posixpath.split(self._location(spark, source))
        return reader.parquet(posixpath.join(parent_dir, f"{{{basename}}}"))

    def landed(self, spark: SparkSession, source: Source) -> DataFrame:
        """Read the changes received so far as a batch DataFrame."""
        return spark.read.schema(_CHANGES.ddl).parquet(self._location(spark, source))

    def backlog_summary(
        self,
        source: Source,
        output: Release,
        table_name: str,
        summarize: Callable[[DataFrame], dict],
    ) -> dict:
        """Return the result of `summarize` on the backlog present when the stream first started.

        The summary is persisted in the stream's checkpoint, so it is stable across restarts. It is
        empty if the stream started without one.
        """
        spark = output.spark
        checkpoint_dir = _checkpoint_path(output, table_name)
        path = f"{checkpoint_dir}/backlog.json"
        if filesystem.exists(spark, path):
            return json.loads(filesystem.read_text(spark, path))
        has_started = filesystem.exists(spark, checkpoint_dir)
        if has_started or not filesystem.exists(spark, self._location(spark, source)):
            return {}
        summary = summarize(self.landed(spark, source))
        filesystem.create_text_file(spark, path, json.dumps(summary))
        return summary

    def append_to_files(
        self,
        stream_df: DataFrame,
        output: Release,
        table_name: str,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write a stream to a file sink at ``<output>/<table_name>`` and read the table back."""
        path = f"{output.folder}/{table_name}"
        writer = (
            stream_df.writeStream.format("parquet")
            .option("path", path)
            .partitionBy(*partition_by)
        )
        self._run(writer, output, table_name)
        return (
            output.spark.read.schema(stream_df.schema)
            .parquet(path)
            .select(stream_df.columns)
        )

    def publish_batches(
        self,
        stream_df: DataFrame,
        output: Release,
        table_name: str,
        apply_batch: Callable[[Release, DataFrame], Release],
        mode: str = "append",
    ) -> Release:
        """Run a stream, publishing one release per micro-batch, and return the final release.

        `apply_batch` takes the latest release and a batch, and returns a draft that includes
        `table_name`. The batch ID is committed with the draft, so replayed batches are skipped.
        Each batch is materialized, so it is cheap to reread and its joins use adaptive execution.
        """
        spark = output.spark
        batch_id_key = f"{table_name}_batch"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Even a skipped batch must be computed so that Spark commits the streaming state.
            with staged(spark, batch_df) as staged_df:
                current_release = latest_release(spark, output.folder)
                if batch_id > current_release.notes.get(batch_id_key, -1):
                    apply_batch(current_release, staged_df).publish(
                        notes={batch_id_key: batch_id}
                    )

        self._run(
            stream_df.writeStream.outputMode(mode).foreachBatch(process_batch),
            output,
            table_name,
        )
        release = latest_release(spark, output.folder)
        if table_name not in release:
            release = apply_batch(
                release, spark.createDataFrame([], stream_df.schema)
            ).commit()
        return release

    def _location(self, spark: SparkSession, source: Source) -> str:
        db = open_registry(spark, source)
        return str(self.path or db.paths(_CHANGES.name)[0]).rstrip("/")

    def _run(self, writer: DataStreamWriter, output: Release, table_name: str) -> None:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        checkpoint_dir = _checkpoint_path(output, table_name)
        query = (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_dir)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


AVAILABLE_FILES = Feed()


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate by ``change_id`` with no time limit. The state store keeps one ID per change."""
    return changes.dropDuplicates(["change_id"])


def _checkpoint_path(output: Release, table_name: str) -> str:
    return f"{output.folder}/_checkpoints/{table_name}"
