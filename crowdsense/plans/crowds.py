"""Jobs on dangerous crowds over the report archive: how they spread, where to
expect and watch for them, which drones miscount, and the archive's repair."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from crowdsense.config import run_dir, use_utc
from crowdsense.operators import crowds
from crowdsense.operators.archive import ARCHIVE_LINE_COLUMNS, repair_archive as repaired
from crowdsense.plans.alerts import backfill_alerts
from crowdsense.plans.fleet import CROWD_INCIDENTS_SQL, archived, crowd_incidents
from crowdsense.plans.sql_common import archive_reports_sql, event_time_sql
from crowdsense.sources.sinks import write_archive_days
from crowdsense.sources.tables import read_archive, table_path

# Default instant (UTC) up to which a forecast over historical reports learns.
LEARN_UNTIL = dt.datetime(2024, 3, 15, tzinfo=dt.timezone.utc)


def crowd_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents in neighbouring cells joined into crowds, so that one crowd
    is handled as a whole while it moves."""
    return crowds.crowd_spread(crowd_incidents(spark, tables_dir))


CROWD_SPREAD_SQL = f"""
WITH RECURSIVE i AS (SELECT *, row_number() OVER (ORDER BY started, cx, cy) AS n FROM ({CROWD_INCIDENTS_SQL}) c),
touch AS (
  SELECT a.n AS a, b.n AS b FROM i a JOIN i b ON abs(a.cx - b.cx) <= 1 AND abs(a.cy - b.cy) <= 1
   AND epoch(b.started) <= epoch(a.ended) + 600 AND epoch(a.started) <= epoch(b.ended) + 600),
reach AS (SELECT n AS root, n FROM i UNION SELECT r.root, t.b FROM reach r JOIN touch t ON r.n = t.a WHERE t.b > r.root),
named AS (
  -- Paths above only pass through later incidents, so a crowd's first one reaches all of it.
  SELECT n, min(root) AS root FROM reach GROUP BY n)
SELECT f.cx AS first_cx, f.cy AS first_cy, min(i.started) AS started, max(i.ended) AS ended, count(*) AS incidents,
       count(DISTINCT (i.cx, i.cy)) AS cells, CAST(sum(i.alerts) AS BIGINT) AS alerts, max(i.peak_density) AS peak_density
FROM named JOIN i ON i.n = named.n JOIN i f ON f.n = named.root GROUP BY f.n, f.cx, f.cy
"""


def crowd_forecast(spark: SparkSession, tables_dir: str, cut: dt.datetime = LEARN_UNTIL) -> DataFrame:
    """Where and at what hour dangerous crowds are likely in the days ahead."""
    return crowds.crowd_forecast(archived(spark, tables_dir, "event_time", "lat", "lon", "density"), cut)


def drone_deployment(spark: SparkSession, tables_dir: str, posts: int = crowds.POSTS) -> DataFrame:
    """Standing posts for drones, near to where dangerous crowds have formed."""
    return crowds.deploy_drones(backfill_alerts(spark, tables_dir), posts)


def drone_count_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drones that count more or fewer people than others over the same
    places; miscounts raise false alarms or hide crowds."""
    return crowds.drone_count_bias(archived(spark, tables_dir, "id", "lat", "lon", "density"))


DRONE_COUNT_BIAS_SQL = f"""
WITH used AS (
  SELECT greatest(456, least(477, CAST(floor(lon / 0.005::DOUBLE) AS BIGINT))) AS cx,
         greatest(9764, least(9777, CAST(floor(lat / 0.005::DOUBLE) AS BIGINT))) AS cy, id, density
  FROM ({archive_reports_sql()}) a
  WHERE id IS NOT NULL AND density IS NOT NULL AND lat BETWEEN 48.82::DOUBLE AND 48.89::DOUBLE AND lon BETWEEN 2.28::DOUBLE AND 2.39::DOUBLE),
own AS (SELECT cx, cy, id, sum(density) AS total, count(*) AS n FROM used GROUP BY cx, cy, id),
peers AS (
  SELECT a.id, a.n, a.total, sum(b.total) / sum(b.n) AS peer
  FROM own a JOIN own b ON a.cx = b.cx AND a.cy = b.cy AND a.id <> b.id GROUP BY a.cx, a.cy, a.id, a.n, a.total)
SELECT id, CAST(sum(n) AS BIGINT) AS reports, sum(total) / sum(n) AS own_density, sum(n * peer) / sum(n) AS peer_density,
       (sum(total) / sum(n)) / nullif(sum(n * peer) / sum(n), 0) AS ratio
FROM peers GROUP BY id
"""


def repair_archive(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the archive anew, each report once and split by day, beside its
    unreadable lines; returns the new archive. The old one stays as it is,
    for readers to leave once this run has ended."""
    use_utc(spark)
    target = target or run_dir(spark, "repair_archive")
    reports, unreadable = repaired(read_archive(spark, table_path(tables_dir, "report_archive")))
    unreadable.write.parquet(f"{target}/unreadable")
    write_archive_days(reports, f"{target}/reports")
    return spark.read.schema(reports.schema).parquet(f"{target}/reports").select(*ARCHIVE_LINE_COLUMNS, "day")


REPAIR_ARCHIVE_SQL = f"""
SELECT seq, id, "timestamp", pos, "nbPeople", surface, speed, battery, temperature,
       CAST(timezone('UTC', {event_time_sql('"timestamp"')}) AS DATE) AS day
FROM (SELECT DISTINCT * FROM report_archive WHERE seq IS NOT NULL) a
"""
