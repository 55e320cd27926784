"""Report topic to alert topic, continuously."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crowdsense.config import DENSITY_THRESHOLD
from crowdsense.operators import alerts as A
from crowdsense.functions.decode import message_seq
from crowdsense.operators.messages import decode_envelope
from crowdsense.schemas import REPORT
from crowdsense.sources.tables import read_topic_stream
from crowdsense.streaming.common import settle_copies, start_stream


# What an alert folder's files hold.
ALERT_FOLDER = "key string, value string, seq long"


def alert_messages(messages: DataFrame, threshold: float = DENSITY_THRESHOLD) -> DataFrame:
    """key (drone id text), value (alert JSON) and seq of the source report,
    for every report above the threshold. Stateless: a late report alerts
    like any other, and a malformed one simply fails the filter."""
    reports = A.with_density(decode_envelope(messages, REPORT))
    return A.encode_alerts(A.detect_alerts(reports, threshold))


def stream_alerts(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    threshold: float = DENSITY_THRESHOLD,
    trigger: str | None = None,
    source_options: dict | None = None,
    sink_options: dict | None = None,
    settle: bool = False,
) -> StreamingQuery:
    """Append alerts to the alert topic: Kafka when ``sink == "kafka"`` (topic
    and servers in ``sink_options``), else a Parquet folder of key, value and
    the source seq. The checkpoint makes restarts resume without losing or
    repeating alerts. ``settle`` drops copies of a message in replayed exports
    (see ``streaming.common.settle_copies``).
    """
    messages = read_topic_stream(spark, source, **(source_options or {}))
    alerts = settle_copies(alert_messages(messages, threshold), settle)
    if sink == "kafka":
        writer = (
            alerts.select("key", "value", seq_header("seq").alias("headers"))
            .writeStream.format("kafka")
            .option("kafka.acks", "all")
            .option("kafka.retries", "3")
            .option("kafka.max.in.flight.requests.per.connection", "1")  # retries keep the order
            .options(**(sink_options or {}))
        )
    else:
        writer = alerts.writeStream.format("parquet").option("path", sink)
    writer = writer.outputMode("append").option("checkpointLocation", checkpoint)
    return start_stream(spark, writer, trigger)


def seq_header(seq: str = "seq") -> Column:
    """Kafka headers carrying the source report's seq, so consumers of the
    alert topic can name the report an alert came from."""
    return F.array(F.struct(F.lit("seq").alias("key"), F.col(seq).cast("string").cast("binary").alias("value")))


def with_source_seq(alerts: DataFrame) -> DataFrame:
    """seq of the source report: from the ``seq`` header when the rows come
    from Kafka with headers, from a seq column when they come from an alert
    folder, else the alert's own partition and offset."""
    if "seq" in alerts.columns:
        return alerts
    own = message_seq()
    if "headers" in alerts.columns:
        header = F.filter("headers", lambda h: h["key"] == F.lit("seq"))
        carried = F.element_at(header, 1)["value"].cast("string").cast("bigint")
        return alerts.withColumn("seq", F.coalesce(carried, own))
    return alerts.withColumn("seq", own)


def read_alert_folder(spark: SparkSession, sink: str) -> DataFrame:
    """Alerts written to a folder, each source report once: rows of one seq
    are copies of one report, so settling whole rows is a hash aggregation."""
    return spark.read.schema(ALERT_FOLDER).parquet(sink).dropDuplicates()
