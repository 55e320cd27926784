"""Jobs over the history of reports: crowd incidents, the flight log, blind
spots of the monitored area, and what the archive and the topic's order lack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdsense.config import DENSITY_THRESHOLD, use_utc
from crowdsense.operators import fleet
from crowdsense.operators.archive import archive_reports
from crowdsense.operators.messages import one_per_message
from crowdsense.plans.sql_common import archive_reports_sql, decoded_reports_sql
from crowdsense.sources.tables import read_archive, read_messages, table_path


def archived(spark: SparkSession, tables_dir: str, *columns: str, where: str = "true") -> DataFrame:
    """Archived reports, each once. Only these columns are shuffled."""
    use_utc(spark)
    rows = archive_reports(read_archive(spark, table_path(tables_dir, "report_archive")), settle=False)
    return one_per_message(rows.where(where).select("seq", *columns))


def crowd_incidents(spark: SparkSession, tables_dir: str, threshold: float = DENSITY_THRESHOLD) -> DataFrame:
    """Dangerous reports from one place joined into incidents, so that each
    crowd is reviewed once instead of alert by alert."""
    alerts = archived(spark, tables_dir, "id", "event_time", "lat", "lon", "density", where=f"density > {threshold}")
    return fleet.crowd_incidents(alerts)


CROWD_INCIDENTS_SQL = f"""
WITH used AS (
  SELECT CAST(floor(lon / 0.005::DOUBLE) AS BIGINT) AS cx, CAST(floor(lat / 0.005::DOUBLE) AS BIGINT) AS cy, id, event_time, density
  FROM ({archive_reports_sql()}) a WHERE density > 7 AND event_time IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL),
cut AS (
  SELECT *, coalesce(epoch(event_time) - lag(epoch(event_time)) OVER (PARTITION BY cx, cy ORDER BY event_time) > 600, false) AS pause FROM used),
numbered AS (
  SELECT *, count(*) FILTER (WHERE pause) OVER (PARTITION BY cx, cy ORDER BY event_time) AS incident FROM cut)
SELECT cx, cy, min(event_time) AS started, max(event_time) AS ended, count(*) AS alerts,
       count(DISTINCT id) AS drones, max(density) AS peak_density
FROM numbered GROUP BY cx, cy, incident
"""


def drone_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight log of the fleet from the archive, for planning and upkeep."""
    columns = "id", "event_time", "lat", "lon", "battery"
    return fleet.drone_flights(archived(spark, tables_dir, *columns, where="id is not null and event_time is not null"))


DRONE_FLIGHTS_SQL = f"""
WITH used AS (
  SELECT seq, id, event_time, battery, lat BETWEEN 48.82::DOUBLE AND 48.89::DOUBLE AND lon BETWEEN 2.28::DOUBLE AND 2.39::DOUBLE AS placed,
         radians(lat) AS lat, radians(lon) AS lon
  FROM ({archive_reports_sql()}) a WHERE id IS NOT NULL AND event_time IS NOT NULL),
cut AS (
  SELECT *, coalesce(epoch(event_time) - lag(epoch(event_time)) OVER (PARTITION BY id ORDER BY event_time, seq) > 300, false) AS pause FROM used),
numbered AS (
  SELECT *, count(*) FILTER (WHERE pause) OVER (PARTITION BY id ORDER BY event_time, seq) AS flight FROM cut),
steps AS (
  SELECT id, flight, 2 * 6371000 * asin(sqrt(pow(sin((lat - lag(lat) OVER f) / 2), 2)
         + cos(lat) * cos(lag(lat) OVER f) * pow(sin((lon - lag(lon) OVER f) / 2), 2))) AS metres
  FROM numbered WHERE placed WINDOW f AS (PARTITION BY id, flight ORDER BY event_time, seq)),
flown AS (SELECT id, flight, sum(metres) AS metres FROM steps GROUP BY id, flight)
SELECT n.id, min(event_time) AS started, max(event_time) AS ended, count(*) AS reports, coalesce(any_value(metres), 0) AS distance_m,
       first(battery ORDER BY event_time, seq) AS first_battery, first(battery ORDER BY event_time DESC, seq DESC) AS last_battery
FROM numbered n LEFT JOIN flown f ON n.id = f.id AND n.flight = f.flight GROUP BY n.id, n.flight
"""


def report_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late each report arrives, to size the watermarks of streams."""
    use_utc(spark)
    return fleet.report_lateness(read_messages(spark, tables_dir, "report_messages"))


REPORT_LATENESS_SQL = f"""
SELECT seq, id, event_time, newest AS newest_event_time, CAST(epoch(newest) - epoch(event_time) AS BIGINT) AS late_seconds
FROM (
  SELECT r.seq, id, event_time, max(event_time) OVER (PARTITION BY id ORDER BY arrived, r.seq ROWS UNBOUNDED PRECEDING) AS newest
  FROM ({decoded_reports_sql()}) r
  JOIN (SELECT DISTINCT CAST("partition" AS BIGINT) * 1000000000000 + "offset" AS seq, "timestamp" AS arrived FROM report_messages) m ON r.seq = m.seq
  WHERE id IS NOT NULL AND event_time IS NOT NULL) n
"""


def archive_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report messages that never reached the archive, as offset ranges."""
    return fleet.archive_gaps(archived(spark, tables_dir, "event_time"))


ARCHIVE_GAPS_SQL = f"""
SELECT CAST(seq // 1000000000000 AS INTEGER) AS "partition", before % 1000000000000 + 1 AS first_offset,
       seq % 1000000000000 - 1 AS last_offset, seq - before - 1 AS missing, time_before, event_time AS time_after
FROM (
  SELECT seq, event_time, lag(seq) OVER p AS before, lag(event_time) OVER p AS time_before
  FROM ({archive_reports_sql()}) a WINDOW p AS (PARTITION BY seq // 1000000000000 ORDER BY seq)) n
WHERE seq - before > 1
"""


def coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blind spots of the monitored area: the longest time nobody watched
    each map cell."""
    return fleet.coverage_gaps(archived(spark, tables_dir, "event_time", "lat", "lon"))


COVERAGE_GAPS_SQL = f"""
WITH used AS (SELECT event_time, lat, lon FROM ({archive_reports_sql()}) a WHERE event_time IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL),
area AS (SELECT x.range AS cx, y.range AS cy FROM range(456, 478) x, range(9764, 9778) y),
inside AS (
  SELECT greatest(456, least(477, CAST(floor(lon / 0.005::DOUBLE) AS BIGINT))) AS cx,
         greatest(9764, least(9777, CAST(floor(lat / 0.005::DOUBLE) AS BIGINT))) AS cy, event_time
  FROM used WHERE lat BETWEEN 48.82::DOUBLE AND 48.89::DOUBLE AND lon BETWEEN 2.28::DOUBLE AND 2.39::DOUBLE),
times AS (
  SELECT cx, cy, event_time FROM inside
  UNION ALL SELECT cx, cy, (SELECT min(event_time) FROM used) FROM area
  UNION ALL SELECT cx, cy, (SELECT max(event_time) FROM used) FROM area),
gaps AS (SELECT cx, cy, event_time AS gap_start, lead(event_time) OVER (PARTITION BY cx, cy ORDER BY event_time) AS gap_end FROM times),
longest AS (
  SELECT *, row_number() OVER (PARTITION BY cx, cy ORDER BY epoch(gap_end) - epoch(gap_start) DESC, gap_start) AS nth
  FROM gaps WHERE gap_end IS NOT NULL)
SELECT l.cx, l.cy, count(i.event_time) AS reports, max(i.event_time) AS last_seen, any_value(gap_start) AS gap_start, any_value(gap_end) AS gap_end
FROM longest l LEFT JOIN inside i ON l.cx = i.cx AND l.cy = i.cy WHERE nth = 1 GROUP BY l.cx, l.cy
"""
