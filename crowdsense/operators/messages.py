"""Report messages to typed reports.

A message is one (topic, partition, offset). Exports can hold the same message
more than once, verbatim; a resent report is a new message with a new offset
and counts again. Decoding is done once per row, and copies are settled after
the decode, on the typed row (copies decode to equal rows), so the shuffle
moves a few typed columns instead of whole JSON bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdsense.functions.clock import epoch_millis, event_time, wire_clock
from crowdsense.functions.geo import sector
from crowdsense.functions.decode import CORRUPT, is_one_value, message_seq, not_a_string, parse_json, strict_string, value_text
from crowdsense.schemas import ALERT, REPORT

DECODED_REPORT_COLUMNS = [
    "seq", "id", "timestamp", "lat", "lon", "nbPeople", "surface",
    "speed", "battery", "temperature", "event_time", "malformed",
]


def decode_envelope(messages: DataFrame, schema=REPORT, keep: tuple[str, ...] = ()) -> DataFrame:
    """seq (taken from the rows when they carry one, else from partition and
    offset), the kept envelope columns, the decoded fields (``pos`` lifted to
    lat and lon), ``event_time`` and ``bad_type``: whether any field had the
    wrong JSON type.

    ``inline(array(...))`` checks and decodes each body exactly once even when
    later filters refer to several of its fields. Outside of it, the check would
    be repeated for every field that a filter or a column refers to.
    """
    kept = [F.col(c) for c in keep]
    seq = F.col("seq") if "seq" in messages.columns else message_seq().alias("seq")
    parsed = messages.select(
        seq,
        *kept,
        F.inline(F.array(F.when(is_one_value(value_text()), parse_json(value_text(), schema)))),
    )
    parsed = parsed.withColumn("report", F.when(F.col("whole"), F.col("report")))
    parsed = parsed.select("seq", *keep, "report.*", F.when(F.col("whole"), F.col(CORRUPT)).otherwise("").alias(CORRUPT))
    fields = [c for c in schema.fieldNames() if c not in ("pos", "id", "timestamp")]
    typed = parsed.select(
        "seq",
        *keep,
        "id",
        strict_string(F.col("timestamp")).alias("timestamp"),
        F.col("pos.lat").alias("lat"),
        F.col("pos.lon").alias("lon"),
        *fields,
        (F.col(CORRUPT).isNotNull() | not_a_string(F.col("timestamp"))).alias("bad_type"),
    )
    return typed.select(
        "seq", *keep, "id", "timestamp", "lat", "lon", *fields,
        event_time("timestamp").alias("event_time"), "bad_type",
    )


def report_malformed() -> Column:
    """A report is malformed when a field had the wrong type or a field the
    alert and map jobs need is missing."""
    required = ["id", "event_time", "lat", "lon", "nbPeople", "surface"]
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    return F.col("bad_type") | missing


def alert_malformed() -> Column:
    """Alerts the notifiers cannot use; an alert may lack its drone id."""
    required = ["event_time", "lat", "lon", "nbPeople", "surface", "density"]
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    return F.col("bad_type") | missing


def one_per_message(df: DataFrame) -> DataFrame:
    """Settle verbatim copies of a message: keep one row per seq.

    Copies are equal in every column, so any one of them will do. Apply it
    after selective filters: copies pass or fail a filter together.
    """
    return df.dropDuplicates()


def decode_reports(messages: DataFrame) -> DataFrame:
    """Every report message as typed columns, its seq, event time and a
    malformed flag; one row per message."""
    decoded = decode_envelope(messages, REPORT).withColumn("malformed", report_malformed())
    return one_per_message(decoded.select(*DECODED_REPORT_COLUMNS))


def decode_alert_messages(messages: DataFrame) -> DataFrame:
    """Every alert message as typed columns with its key text, event time and
    a malformed flag. The density is the one the alert carries."""
    decoded = decode_envelope(messages, ALERT, keep=("key",))
    return decoded.select(
        "seq",
        F.make_valid_utf8(F.col("key").cast("string")).alias("key"),
        "id", "timestamp", "lat", "lon", "nbPeople", "surface", "speed",
        "battery", "temperature", "density", "event_time",
        sector("lat", "lon").alias("sector"),
        alert_malformed().alias("malformed"),
    )


def with_raw_if_malformed(messages: DataFrame) -> DataFrame:
    """Decoded reports, one per message, with ``raw``: the text of a malformed
    message, null for a valid one."""
    decoded = decode_envelope(messages, REPORT, keep=("value",)).withColumn("malformed", report_malformed())
    return one_per_message(decoded.select(*DECODED_REPORT_COLUMNS, F.when(F.col("malformed"), value_text()).alias("raw")))


def split_malformed(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, quarantine): valid reports, and malformed messages with their
    raw text. Each message lands in exactly one of them, once."""
    rows = with_raw_if_malformed(messages)
    return rows.where(~F.col("malformed")).drop("raw"), rows.where("malformed").select("seq", "raw")


def report_times(messages: DataFrame) -> DataFrame:
    """Clock text of each report with its UTC instant and epoch milliseconds."""
    times = decode_envelope(messages, REPORT).where(F.col("timestamp").isNotNull())
    return one_per_message(
        times.select(
            "seq", "timestamp", "event_time", epoch_millis("event_time").alias("epoch_ms")
        )
    )


def message_counts(messages: DataFrame) -> DataFrame:
    """messages, malformed and valid, one row; copies of a message count once."""
    flagged = decode_envelope(messages, REPORT).select(
        "seq", report_malformed().alias("malformed")
    )
    per_message = flagged.groupBy("seq").agg(F.max(F.col("malformed").cast("int")).alias("bad"))
    return per_message.agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum("bad"), F.lit(0)).cast("bigint").alias("malformed"),
    ).select(
        "messages", "malformed", (F.col("messages") - F.col("malformed")).alias("valid")
    )


def with_event_time(reports: DataFrame, text: str = "timestamp") -> DataFrame:
    """Add the UTC instant of the clock text and its epoch milliseconds."""
    return reports.withColumn("event_time", event_time(text)).withColumn(
        "epoch_ms", epoch_millis("event_time")
    )


def with_wire_timestamp(rows: DataFrame, instant: str = "event_time") -> DataFrame:
    """Write an instant back as drone clock text, ready for publishing."""
    return rows.withColumn("timestamp", wire_clock(instant))
