"""The streaming jobs run over the shipped tables.

Each function replays a table as a stream into fresh folders under the
shared checkpoint folder, drains it (``availableNow``), and returns the
job's final output read back from its sink. Exported topics can hold a
message more than once, so replays settle copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdsense.config import run_dir, use_utc
from crowdsense.operators.archive import ARCHIVE_LINE_COLUMNS
from crowdsense.plans.alerts import ALERT_OUTBOX_SQL, REPORTS_OUTBOX_SQL
from crowdsense.plans.heatmap import LIVE_MAP_REFRESH_SQL
from crowdsense.plans.reports import ARCHIVE_REPORTS_SQL
from crowdsense.plans.sql_common import decoded_reports_sql
from crowdsense.plans.statistics import stats_sql
from crowdsense.plans.timeseries import LATEST_STATE_SQL, REPLAY_AS_OF
from crowdsense.sources.tables import parquet_stream, read_table, table_path
from crowdsense.streaming import alerts as SA
from crowdsense.streaming import archive as SR
from crowdsense.streaming import live_map as SL
from crowdsense.streaming import notify as SN
from crowdsense.streaming import points as SP
from crowdsense.streaming import state as SS
from crowdsense.streaming.common import drain


def stream_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert messages (key, value) the alert stream writes for the report topic."""
    use_utc(spark)
    run = run_dir(spark, "stream_alerts")
    drain(SA.stream_alerts(
        spark, table_path(tables_dir, "report_messages"), f"{run}/alerts", f"{run}/checkpoint",
        settle=True,
    ))
    return SA.read_alert_folder(spark, f"{run}/alerts").select("key", "value")


def _json_member(name: str, value_sql: str) -> str:
    return f"""CASE WHEN {value_sql} IS NOT NULL THEN '"{name}":' || {value_sql} END"""


# The alert messages as this library writes them: JSON members in field
# order, null fields left out, numbers in their shortest form.
STREAM_ALERTS_SQL = f"""
SELECT CAST(id AS VARCHAR) AS "key",
       '{{' || concat_ws(',',
         {_json_member('id', 'CAST(id AS VARCHAR)')},
         {_json_member('timestamp', 'CAST(to_json("timestamp") AS VARCHAR)')},
         CASE WHEN lat IS NOT NULL OR lon IS NOT NULL THEN '"pos":{{' || concat_ws(',',
           {_json_member('lat', 'CAST(lat AS VARCHAR)')}, {_json_member('lon', 'CAST(lon AS VARCHAR)')}) || '}}' END,
         {_json_member('nbPeople', 'CAST("nbPeople" AS VARCHAR)')},
         {_json_member('surface', 'CAST(surface AS VARCHAR)')},
         {_json_member('speed', 'CAST(speed AS VARCHAR)')},
         {_json_member('battery', 'CAST(battery AS VARCHAR)')},
         {_json_member('temperature', 'CAST(temperature AS VARCHAR)')},
         {_json_member('density', 'CAST(density AS VARCHAR)')}) || '}}' AS "value"
FROM (SELECT *, CAST("nbPeople" AS DOUBLE) / NULLIF(surface, 0) AS density FROM ({decoded_reports_sql()}) r) x
WHERE density > 7
"""


STREAM_POINTS_SQL = f"""
SELECT 'drone' AS measurement, CAST(id AS VARCHAR) AS id, event_time AS "time", lon, lat,
       CAST("nbPeople" AS BIGINT) AS "nbPeople", CAST("nbPeople" // NULLIF(surface, 0) AS BIGINT) AS density, seq
FROM ({decoded_reports_sql()}) r
WHERE id IS NOT NULL AND event_time IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
  AND "nbPeople" // NULLIF(surface, 0) IS NOT NULL
"""


def archive_reports_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive after an incremental run: one line per message."""
    use_utc(spark)
    run = run_dir(spark, "archive_incremental")
    drain(SR.archive_incrementally(
        spark, table_path(tables_dir, "report_messages"), f"{run}/archive", f"{run}/checkpoint",
        settle=True,
    ))
    lines = SR.read_incremental_archive(spark, f"{run}/archive")
    return lines.select(*ARCHIVE_LINE_COLUMNS).dropDuplicates()


ARCHIVE_REPORTS_INCREMENTAL_SQL = ARCHIVE_REPORTS_SQL


def stream_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The points table the live loader builds from the report topic."""
    use_utc(spark)
    run = run_dir(spark, "stream_points")
    for query in SP.stream_points(
        spark, table_path(tables_dir, "report_messages"), f"{run}/points", f"{run}/checkpoint",
        rejects=f"{run}/rejects", settle=True,
    ):
        drain(query)
    return SP.read_stream_points(spark, f"{run}/points")


def stream_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outbox the two notifiers fill from the alert topic."""
    use_utc(spark)
    run = run_dir(spark, "stream_notifications")
    alerts = parquet_stream(spark, table_path(tables_dir, "alert_messages"))
    for query in SN.stream_notifications(
        spark, alerts, read_table(spark, tables_dir, "routes"), read_table(spark, tables_dir, "recipients"),
        f"{run}/outbox", f"{run}/checkpoint", quarantine=f"{run}/quarantine",
    ):
        drain(query)
    return SN.read_outbox(spark, f"{run}/outbox")


STREAM_NOTIFICATIONS_SQL = ALERT_OUTBOX_SQL


def reports_to_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outbox filled end to end from the report topic, through the alert topic."""
    use_utc(spark)
    run = run_dir(spark, "reports_to_outbox")
    for query in SN.reports_to_outbox(
        spark, table_path(tables_dir, "report_messages"), read_table(spark, tables_dir, "routes"),
        read_table(spark, tables_dir, "recipients"), f"{run}/alerts", f"{run}/outbox", f"{run}/checkpoint",
        settle=True,
    ):
        drain(query)
    return SN.read_outbox(spark, f"{run}/outbox")


REPORTS_TO_OUTBOX_SQL = REPORTS_OUTBOX_SQL


def stream_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest-state table after the points stream is drained."""
    use_utc(spark)
    run = run_dir(spark, "stream_latest_state")
    points = parquet_stream(spark, table_path(tables_dir, "points"))
    drain(SS.stream_latest_state(spark, points, f"{run}/state", f"{run}/checkpoint"))
    return SS.read_state(spark, f"{run}/state")


STREAM_LATEST_STATE_SQL = LATEST_STATE_SQL


def stream_drone_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-drone statistics kept current over the report topic."""
    use_utc(spark)
    run = run_dir(spark, "stream_drone_statistics")
    messages = parquet_stream(spark, table_path(tables_dir, "report_messages"))
    drain(SS.stream_drone_statistics(
        spark, messages, f"{run}/stats", f"{run}/checkpoint", settle=True
    ))
    return SS.read_stream_stats(spark, f"{run}/stats")


STREAM_DRONE_STATISTICS_SQL = stats_sql(
    "time",
    f"SELECT *, CAST(\"nbPeople\" AS DOUBLE) / NULLIF(surface, 0) AS density FROM ({decoded_reports_sql()}) r",
)


def stream_live_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live map's cells after the points stream is drained and a refresh
    runs at the replay instant."""
    use_utc(spark)
    run = run_dir(spark, "stream_live_map")
    points = parquet_stream(spark, table_path(tables_dir, "points"))
    SL.stream_live_map(
        spark, points, f"{run}/store", f"{run}/map", f"{run}/checkpoint", clock=lambda: REPLAY_AS_OF, every=None
    )
    cells, _ = SL.read_live_map(spark, f"{run}/map")
    return cells


STREAM_LIVE_MAP_SQL = LIVE_MAP_REFRESH_SQL
