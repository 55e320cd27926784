"""Sector alert escalation as a stream: hour-long windows per sector, sliding
every 15 minutes, emitted once final."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crowdsense.config import DENSITY_THRESHOLD
from crowdsense.operators import alerts as A
from crowdsense.operators.messages import decode_envelope
from crowdsense.plans.activity import alert_windows
from crowdsense.schemas import REPORT
from crowdsense.sources.tables import read_topic_stream
from crowdsense.streaming.common import with_trigger


def escalations(messages: DataFrame, min_alerts: int = 20, late: str = "2 hours",
                threshold: float = DENSITY_THRESHOLD) -> DataFrame:
    """Windows with at least ``min_alerts`` alerts. The watermark lets a
    window close ``late`` after the newest event time seen; alerts arriving
    later than that are left out of the windows (the alerts themselves are
    still raised by the stateless alert job). State holds the open windows
    only."""
    reports = A.with_density(decode_envelope(messages, REPORT))
    alerts = A.with_sector(A.detect_alerts(reports, threshold)).where(
        F.col("event_time").isNotNull() & F.col("sector").isNotNull()
    )
    windows = alert_windows(
        alerts.select("seq", "id", "event_time", "sector", "density").withWatermark("event_time", late)
    )
    return windows.where(F.col("alerts") >= F.lit(min_alerts))


def stream_escalations(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    min_alerts: int = 20,
    late: str = "2 hours",
    trigger: str | None = None,
    source_options: dict | None = None,
) -> StreamingQuery:
    """Append each closed window that needs escalation to a Parquet folder."""
    rows = escalations(read_topic_stream(spark, source, **(source_options or {})), min_alerts, late)
    writer = (
        rows.writeStream.format("parquet").option("path", sink)
        .option("checkpointLocation", checkpoint).outputMode("append")
    )
    return with_trigger(writer, trigger).start()
