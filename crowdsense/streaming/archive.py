"""Incremental archive: report topic to JSON Lines, each message once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crowdsense.operators.archive import archive_lines
from crowdsense.operators.messages import DECODED_REPORT_COLUMNS, decode_envelope, one_per_message, report_malformed
from crowdsense.schemas import ARCHIVE, REPORT
from crowdsense.sources.tables import read_topic_stream
from crowdsense.streaming.common import committed_versions, settle_copies, start_stream, write_version


def archive_incrementally(
    spark: SparkSession,
    source: str,
    archive_dir: str,
    checkpoint: str,
    trigger: str | None = None,
    source_options: dict | None = None,
    settle: bool = False,
) -> StreamingQuery:
    """Append new messages to the archive, then stop once the input is drained.

    The checkpoint records what was consumed, so a re-run appends only
    messages that arrived since, and a restart neither skips nor repeats.
    Each micro-batch settles copies of a message and writes one folder named
    after its batch id; a replayed batch whose folder is complete writes
    nothing, and an interrupted attempt is never read, so the archive never
    holds a line twice from a retry. ``settle`` also drops copies of a
    message that a replayed export spreads over several batches. The folder
    receives no other writes.
    """
    reports = decode_envelope(read_topic_stream(spark, source, **(source_options or {})), REPORT)
    lines = archive_lines(reports.withColumn("malformed", report_malformed()).select(*DECODED_REPORT_COLUMNS))
    lines = settle_copies(lines, settle)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_version(one_per_message(batch), archive_dir, batch_id, fmt="json")

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return start_stream(spark, writer, trigger)


def read_incremental_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Every line of the archive's complete batch folders, read with the
    report schema."""
    folders = committed_versions(spark, archive_dir)
    if not folders:
        return spark.createDataFrame([], ARCHIVE)
    return spark.read.schema(ARCHIVE).json(folders)
