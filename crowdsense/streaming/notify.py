"""Alert topic to addressed notices, continuously; and the end-to-end chain
from the report topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crowdsense.config import DENSITY_THRESHOLD
from crowdsense.operators import alerts as A
from crowdsense.operators import notify as N
from crowdsense.functions.decode import value_text
from crowdsense.operators.messages import alert_malformed, decode_envelope
from crowdsense.schemas import ALERT
from crowdsense.functions.geo import sector
from crowdsense.sources.tables import parquet_stream, read_topic_stream
from crowdsense.streaming.alerts import ALERT_FOLDER, stream_alerts, with_source_seq
from crowdsense.streaming.common import with_trigger


def decoded_alerts(messages: DataFrame) -> DataFrame:
    """Alert rows (an envelope, or key, value and seq from an alert folder)
    decoded with event time, sector and the malformed flag."""
    decoded = decode_envelope(with_source_seq(messages), ALERT, keep=("value",))
    return decoded.withColumn("sector", sector("lat", "lon")).withColumn("malformed", alert_malformed())


def stream_notifications(
    spark: SparkSession,
    alerts: DataFrame,
    routes: DataFrame,
    recipients: DataFrame,
    outbox: str,
    checkpoint: str,
    quarantine: str | None = None,
    trigger: str | None = None,
) -> list[StreamingQuery]:
    """Turn streaming alert rows into notices in the outbox.

    Two consumers read every alert independently, each with its own
    checkpoint: the card consumer routes alerts to sector channels, the text
    consumer copies them to every recipient chat. routes and recipients are
    static tables joined to the stream.
    Malformed alerts go to ``quarantine`` with their raw text and never stop a stream.
    """
    decoded = decoded_alerts(alerts)
    usable = A.usable_alerts(decoded)
    cards = N.sector_cards(A.route_alerts(usable, routes))
    texts = N.recipient_texts(A.fan_out_alerts(usable, recipients))
    rows = {"card": _outbox(cards, "card"), "text": _outbox(texts, "text")}
    queries = []
    for channel, frame in rows.items():
        writer = (
            frame.writeStream.format("parquet")
            .option("path", f"{outbox}/channel={channel}")
            .option("checkpointLocation", f"{checkpoint}/{channel}")
            .outputMode("append")
        )
        queries.append(with_trigger(writer, trigger).start())
    if quarantine:
        bad = decoded.where(F.col("malformed")).select("seq", "id", "timestamp", "lat", "lon", "density", value_text().alias("raw"))
        writer = (
            bad.writeStream.format("parquet")
            .option("path", quarantine)
            .option("checkpointLocation", f"{checkpoint}/quarantine")
            .outputMode("append")
        )
        queries.append(with_trigger(writer, trigger).start())
    return queries


def _outbox(frame: DataFrame, channel: str) -> DataFrame:
    body = "card" if channel == "card" else "body"
    return frame.select(
        "destination", "seq", "id", "event_time", "sector", "density_text", F.col(body).alias("body")
    )


def read_outbox(spark: SparkSession, outbox: str) -> DataFrame:
    """All notices of the outbox: channel, destination, seq, id, event_time,
    sector, density_text and body; each (channel, destination, seq) once.
    Each channel folder is read through its sink log, so files of a batch
    that never committed are not seen."""
    parts = [
        spark.read.parquet(f"{outbox}/channel={channel}").withColumn("channel", F.lit(channel)).select(*N.OUTBOX_COLUMNS)
        for channel in ("card", "text")
    ]
    return parts[0].union(parts[1]).dropDuplicates()


def reports_to_outbox(
    spark: SparkSession,
    reports_source: str,
    routes: DataFrame,
    recipients: DataFrame,
    alert_topic: str,
    outbox: str,
    checkpoint: str,
    threshold: float = DENSITY_THRESHOLD,
    trigger: str | None = None,
    source_options: dict | None = None,
    alert_options: dict | None = None,
    settle: bool = False,
) -> list[StreamingQuery]:
    """The alert job and both notifiers chained: reports above the threshold
    are written to the alert topic, and the notifiers stream from there.
    Each stage has its own checkpoint. The report's seq travels with each
    alert (a column in an alert folder, a header on Kafka), so notices name
    the report. ``alert_topic`` is a folder, or ``"kafka"`` with the topic
    and servers in ``alert_options``."""
    first = stream_alerts(
        spark, reports_source, alert_topic, f"{checkpoint}/alerts", threshold, trigger,
        source_options=source_options, sink_options=alert_options, settle=settle,
    )
    if trigger in (None, "available-now"):
        first.awaitTermination()
    if alert_topic == "kafka":
        options = {k: v for k, v in (alert_options or {}).items() if k != "topic"}
        alerts = read_topic_stream(
            spark, "kafka", subscribe=(alert_options or {}).get("topic", "alerts"), includeHeaders="true", **options
        )
    else:
        alerts = parquet_stream(spark, alert_topic, schema=ALERT_FOLDER)
    return [first] + stream_notifications(
        spark, alerts, routes, recipients, outbox, f"{checkpoint}/notify", trigger=trigger
    )
