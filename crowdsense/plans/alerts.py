"""Alert jobs: the alert rule over report messages or the archive, alert
decoding, routing to sector channels and copies to recipient chats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdsense.config import DENSITY_THRESHOLD, run_dir, use_utc
from crowdsense.functions.clock import event_time
from crowdsense.operators import alerts as A
from crowdsense.operators import notify as N
from crowdsense.operators.messages import decode_alert_messages, decode_envelope, one_per_message
from crowdsense.plans.sql_common import (
    archive_reports_sql,
    decoded_messages_sql,
    decoded_reports_sql,
    event_time_sql,
    sector_sql,
)
from crowdsense.schemas import REPORT
from crowdsense.sources.tables import read_messages, read_table

ALERT_COLUMNS = ["seq", "id", "event_time", "lat", "lon", "nbPeople", "surface", "density", "sector"]


def dangerous_crowds(spark: SparkSession, tables_dir: str, threshold: float = DENSITY_THRESHOLD) -> DataFrame:
    """Every report message above ``threshold`` people per square metre,
    with its sector, whatever its other fields; each message once.

    The density filter runs before copies of a message are settled, so only
    alerting rows reach the shuffle.
    """
    use_utc(spark)
    reports = decode_envelope(read_messages(spark, tables_dir, "report_messages"), REPORT)
    alerts = A.with_sector(A.detect_alerts(A.with_density(reports), threshold))
    return one_per_message(alerts.select(*ALERT_COLUMNS))


DANGEROUS_CROWDS_SQL = f"""
SELECT seq, id, event_time, lat, lon, "nbPeople", surface,
       CAST("nbPeople" AS DOUBLE) / NULLIF(surface, 0) AS density,
       {sector_sql('lat', 'lon')} AS sector
FROM ({decoded_reports_sql()}) r
WHERE CAST("nbPeople" AS DOUBLE) / NULLIF(surface, 0) > 7
"""


def backfill_alerts(spark: SparkSession, tables_dir: str, threshold: float = DENSITY_THRESHOLD) -> DataFrame:
    """The alert rule replayed over the whole archive; each archive report once.
    A null position gives null lat, lon and sector; the row stays."""
    use_utc(spark)
    archive = read_table(spark, tables_dir, "report_archive").where(F.col("seq").isNotNull())
    reports = archive.select(
        "seq", "id", event_time("timestamp").alias("event_time"),
        F.col("pos.lat").alias("lat"), F.col("pos.lon").alias("lon"), "nbPeople", "surface",
    )
    alerts = A.with_sector(A.detect_alerts(A.with_density(reports), threshold))
    return one_per_message(alerts.select(*ALERT_COLUMNS))


BACKFILL_ALERTS_SQL = f"""
SELECT seq, id, event_time, lat, lon, "nbPeople", surface, density, {sector_sql('lat', 'lon')} AS sector
FROM ({archive_reports_sql()}) a
WHERE density > 7
"""


def decode_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alert message decoded with event time, sector and a flag for
    alerts the notifiers cannot use. The alert topic holds each (partition,
    offset) once, so no copies need settling and no shuffle runs."""
    use_utc(spark)
    return decode_alert_messages(read_messages(spark, tables_dir, "alert_messages"))


DECODED_ALERTS_SQL = f"""
SELECT seq, "key", id, "timestamp", lat, lon, "nbPeople", surface, speed, battery, temperature,
       density, event_time, {sector_sql('lat', 'lon')} AS sector,
       bad OR event_time IS NULL OR lat IS NULL OR lon IS NULL OR "nbPeople" IS NULL
          OR surface IS NULL OR density IS NULL AS malformed
FROM (SELECT *, {event_time_sql('"timestamp"')} AS event_time
      FROM ({decoded_messages_sql('alert_messages', with_density=True)}) d) e
"""


def usable_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.usable_alerts(decode_alerts(spark, tables_dir))


def route_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable alert with its sector's chat channel."""
    routed = A.route_alerts(usable_alerts(spark, tables_dir), read_table(spark, tables_dir, "routes"))
    return routed.select("seq", "sector", "destination", "id", "event_time", "density")


ROUTE_ALERTS_SQL = f"""
SELECT a.seq, a.sector, r.destination, a.id, a.event_time, a.density
FROM ({DECODED_ALERTS_SQL}) a JOIN routes r ON a.sector = r.sector
WHERE NOT a.malformed AND r.destination IS NOT NULL
"""


def fan_out_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable alert once per recipient chat."""
    copies = A.fan_out_alerts(usable_alerts(spark, tables_dir), read_table(spark, tables_dir, "recipients"))
    return copies.select("seq", "destination", "id", "event_time", "sector", "density")


FAN_OUT_ALERTS_SQL = f"""
SELECT a.seq, r.destination, a.id, a.event_time, a.sector, a.density
FROM ({DECODED_ALERTS_SQL}) a CROSS JOIN recipients r
WHERE NOT a.malformed
"""


CARD_COLUMNS = [
    "seq", "destination", "sector", "location", "date", "clock", "people", "area", "density_text", "card",
]
TEXT_COLUMNS = [
    "seq", "destination", "sector", "location", "time_text", "people", "density_text", "area", "body",
]


def _routed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.route_alerts(usable_alerts(spark, tables_dir), read_table(spark, tables_dir, "routes"))


def _copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.fan_out_alerts(usable_alerts(spark, tables_dir), read_table(spark, tables_dir, "recipients"))


def _sent(spark: SparkSession, notices: DataFrame, outbox: str | None, channel: str) -> DataFrame:
    """Put notices into the outbox and read back what it then holds."""
    folder = f"{outbox or run_dir(spark, 'outbox')}/channel={channel}"
    notices.write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def notify_sector_channels(spark: SparkSession, tables_dir: str, outbox: str | None = None) -> DataFrame:
    """The alert card for every routed alert, put into the outbox for its
    sector's channel."""
    cards = N.sector_cards(_routed(spark, tables_dir)).withColumn("body", F.col("card"))
    return _sent(spark, cards, outbox, "card").select(*CARD_COLUMNS)


def notify_recipients(spark: SparkSession, tables_dir: str, outbox: str | None = None) -> DataFrame:
    """The eight-line text notice for every usable alert, put into the outbox
    once per recipient."""
    return _sent(spark, N.recipient_texts(_copies(spark, tables_dir)), outbox, "text").select(*TEXT_COLUMNS)


def _usable_alerts_sql() -> str:
    return f"SELECT * FROM ({DECODED_ALERTS_SQL}) a WHERE NOT malformed"


def _texts_sql(alerts_sql: str) -> str:
    return f"""
SELECT seq, destination, sector, location, time_text, people, density_text, area,
       concat_ws(chr(10), 'A crowd has grown too dense', 'at ' || location, 'drone clock ' || time_text,
                 CAST(people AS VARCHAR) || ' persons counted', density_text || ' on each m²',
                 'within ' || area, 'in city sector ' || sector, 'Please send the nearest team to make room.') AS body,
       id, event_time
FROM (
  SELECT a.seq, r.destination, a.sector, CAST(a.lat AS VARCHAR) || ', ' || CAST(a.lon AS VARCHAR) AS location,
         a."timestamp" AS time_text, a."nbPeople" AS people, printf('%.2f', a.density) AS density_text,
         CAST(a.surface AS VARCHAR) || ' m²' AS area, a.id, a.event_time
  FROM ({alerts_sql}) a CROSS JOIN recipients r) t
"""


def _cards_sql(alerts_sql: str) -> str:
    return f"""
SELECT seq, destination, sector, location, "date", clock, people, area, density_text,
       json_object(
         'title', 'Crowd above the safe limit',
         'description', 'Seen by a drone at ' || location,
         'color', 16711680,
         'fields', [json_object('name', 'Date', 'value', "date"), json_object('name', 'Time', 'value', clock),
                    json_object('name', 'Sector', 'value', sector),
                    json_object('name', 'People', 'value', CAST(people AS VARCHAR)),
                    json_object('name', 'Area', 'value', area),
                    json_object('name', 'Density', 'value', density_text || ' on each m²'),
                    json_object('name', 'Map', 'value', '/live-map')])::VARCHAR AS card,
       id, event_time
FROM (
  SELECT a.seq, r.destination, a.sector, CAST(a.lat AS VARCHAR) || ',' || CAST(a.lon AS VARCHAR) AS location,
         strftime(timezone('UTC', a.event_time), '%d/%m/%y') AS "date",
         strftime(timezone('UTC', a.event_time), '%H:%M:%S') AS clock,
         a."nbPeople" AS people, CAST(a.surface AS VARCHAR) || ' m²' AS area,
         CAST(CAST(printf('%.2f', a.density) AS DOUBLE) AS VARCHAR) AS density_text, a.id, a.event_time
  FROM ({alerts_sql}) a JOIN routes r ON a.sector = r.sector
  WHERE r.destination IS NOT NULL) t
"""


def outbox_sql(alerts_sql: str) -> str:
    """The outbox rows for usable alerts given as SQL (seq, id, timestamp,
    lat, lon, nbPeople, surface, density, event_time, sector)."""
    return f"""
SELECT 'card' AS channel, destination, seq, id, event_time, sector, density_text, card AS body
FROM ({_cards_sql(alerts_sql)}) c
UNION ALL
SELECT 'text' AS channel, destination, seq, id, event_time, sector, density_text, body
FROM ({_texts_sql(alerts_sql)}) t
"""


USABLE_ALERTS_SQL = f"SELECT * FROM ({DECODED_ALERTS_SQL}) a WHERE NOT malformed"

NOTIFY_RECIPIENTS_SQL = f"""
SELECT seq, destination, sector, location, time_text, people, density_text, area, body
FROM ({_texts_sql(USABLE_ALERTS_SQL)}) t
"""

NOTIFY_SECTOR_CHANNELS_SQL = f"""
SELECT seq, destination, sector, location, "date", clock, people, area, density_text, card
FROM ({_cards_sql(USABLE_ALERTS_SQL)}) c
"""

ALERT_OUTBOX_SQL = outbox_sql(USABLE_ALERTS_SQL)

REPORT_ALERTS_SQL = f"""
SELECT seq, id, "timestamp", lat, lon, "nbPeople", surface, density, event_time, {sector_sql('lat', 'lon')} AS sector
FROM (SELECT *, CAST("nbPeople" AS DOUBLE) / NULLIF(surface, 0) AS density FROM ({decoded_reports_sql()}) r) x
WHERE density > 7 AND event_time IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
"""

REPORTS_OUTBOX_SQL = outbox_sql(REPORT_ALERTS_SQL)
