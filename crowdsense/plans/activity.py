"""Operational summaries of the report topic: where alerts cluster hour by
hour, and how active each drone is each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdsense.config import DENSITY_THRESHOLD, use_utc
from crowdsense.functions.geo import sector
from crowdsense.operators import alerts as A
from crowdsense.operators.messages import decode_envelope, one_per_message, report_malformed
from crowdsense.plans.sql_common import decoded_reports_sql, sector_sql
from crowdsense.schemas import REPORT
from crowdsense.sources.tables import read_messages


def sector_alert_summary(spark: SparkSession, tables_dir: str, threshold: float = DENSITY_THRESHOLD) -> DataFrame:
    """Alerts per sector and UTC hour of event time: how many, from how many
    drones, and their highest and mean density. Alerts without a readable
    time or a position are left out; each message counts once."""
    use_utc(spark)
    reports = A.with_density(decode_envelope(read_messages(spark, tables_dir, "report_messages"), REPORT))
    alerts = A.with_sector(A.detect_alerts(reports, threshold)).where(
        F.col("event_time").isNotNull() & F.col("sector").isNotNull()
    )
    alerts = one_per_message(alerts.select("seq", "id", "event_time", "sector", "density"))
    return alerts.groupBy("sector", F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.countDistinct("id").alias("drones"),
        F.max("density").alias("max_density"),
        F.avg("density").alias("avg_density"),
    )


SECTOR_ALERT_SUMMARY_SQL = f"""
SELECT sector, date_trunc('hour', event_time) AS hour, count(*) AS alerts, count(DISTINCT id) AS drones,
       max(density) AS max_density, avg(density) AS avg_density
FROM (SELECT *, CAST("nbPeople" AS DOUBLE) / NULLIF(surface, 0) AS density, {sector_sql('lat', 'lon')} AS sector
      FROM ({decoded_reports_sql()}) r) a
WHERE density > 7 AND event_time IS NOT NULL AND sector IS NOT NULL
GROUP BY 1, 2
"""


def drone_daily_activity(spark: SparkSession, tables_dir: str, threshold: float = DENSITY_THRESHOLD) -> DataFrame:
    """Per drone and UTC day of event time: reports, how many were malformed,
    how many alerted, how many sectors it covered, and when it was first and
    last seen. Reports without an id or a readable time are left out."""
    use_utc(spark)
    reports = decode_envelope(read_messages(spark, tables_dir, "report_messages"), REPORT)
    reports = reports.where(F.col("id").isNotNull() & F.col("event_time").isNotNull()).select(
        "seq", "id", "event_time",
        report_malformed().alias("malformed"),
        (A.density() > F.lit(threshold)).alias("alert"),
        sector("lat", "lon").alias("sector"),
    )
    reports = one_per_message(reports)
    return reports.groupBy("id", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(F.col("malformed"), 1)).alias("malformed"),
        F.count(F.when(F.col("alert"), 1)).alias("alerts"),
        F.countDistinct("sector").alias("sectors"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


DRONE_DAILY_ACTIVITY_SQL = f"""
SELECT id, CAST(timezone('UTC', event_time) AS DATE) AS day, count(*) AS reports,
       count(*) FILTER (WHERE malformed) AS malformed,
       count(*) FILTER (WHERE CAST("nbPeople" AS DOUBLE) / NULLIF(surface, 0) > 7) AS alerts,
       count(DISTINCT {sector_sql('lat', 'lon')}) AS sectors,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM ({decoded_reports_sql()}) r
WHERE id IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2
"""


def alert_windows(alerts: DataFrame, width: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Alerts per sector in sliding event-time windows. Works on a stream too
    (with a watermark on event_time set by the caller); distinct drones are
    then counted approximately, as streams allow no exact distinct count."""
    drones = (
        F.approx_count_distinct("id").alias("drones") if alerts.isStreaming else F.countDistinct("id").alias("drones")
    )
    grouped = alerts.groupBy("sector", F.window("event_time", width, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("alerts"), drones, F.max("density").alias("max_density")
    )
    return grouped.select(
        "sector", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "alerts", F.col("drones").cast("bigint").alias("drones"), "max_density",
    )


def sector_alert_escalation(
    spark: SparkSession, tables_dir: str, min_alerts: int = 20, threshold: float = DENSITY_THRESHOLD
) -> DataFrame:
    """Sector and hour-long windows (sliding every 15 minutes) holding at
    least ``min_alerts`` alerts: where a supervisor should be paged rather
    than each alert handled alone. Each message counts once; alerts without a
    readable time or position are left out."""
    use_utc(spark)
    reports = A.with_density(decode_envelope(read_messages(spark, tables_dir, "report_messages"), REPORT))
    alerts = A.with_sector(A.detect_alerts(reports, threshold)).where(
        F.col("event_time").isNotNull() & F.col("sector").isNotNull()
    )
    alerts = one_per_message(alerts.select("seq", "id", "event_time", "sector", "density"))
    return alert_windows(alerts).where(F.col("alerts") >= F.lit(min_alerts))


SECTOR_ALERT_ESCALATION_SQL = f"""
WITH a AS (
  SELECT DISTINCT seq, id, event_time, sector, density FROM (
    SELECT seq, id, event_time, CAST("nbPeople" AS DOUBLE) / NULLIF(surface, 0) AS density,
           {sector_sql('lat', 'lon')} AS sector
    FROM ({decoded_reports_sql()}) r) x
  WHERE density > 7 AND event_time IS NOT NULL AND sector IS NOT NULL),
w AS (
  SELECT a.*, to_timestamp((floor(epoch(event_time) / 900) - k.range) * 900) AS window_start
  FROM a, range(0, 4) k)
SELECT sector, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS alerts,
       count(DISTINCT id) AS drones, max(density) AS max_density
FROM w
GROUP BY 1, 2, 3
HAVING count(*) >= 20
"""
