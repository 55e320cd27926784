"""Time-series jobs: points from the archive, settling repeated writes, the
latest state and status board, the live map's range query, the long and wide
shapes, and merging new reports into the points store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdsense.config import DRONE_MEASUREMENT, LOOKBACK_SECONDS, run_dir, use_utc
from crowdsense.operators import points as P
from crowdsense.operators.archive import archive_reports
from crowdsense.operators.messages import decode_envelope, one_per_message
from crowdsense.plans.sql_common import archive_reports_sql, decoded_reports_sql
from crowdsense.schemas import REPORT
from crowdsense.sources.sinks import write_points
from crowdsense.sources.store import read_points_store, upsert_points
from crowdsense.sources.tables import read_archive, read_messages, read_table, table_path

# Default instant (UTC) for replaying the live map over historical points.
REPLAY_AS_OF = dt.datetime(2024, 3, 29, 1, tzinfo=dt.timezone.utc)


def backfill_points(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Append points built from the whole archive, as the live loader writes
    them, to a points store (a new one by default); returns the store's points."""
    use_utc(spark)
    store = store or f"{run_dir(spark, 'backfill_points')}/points"
    reports = archive_reports(read_archive(spark, table_path(tables_dir, "report_archive")))
    write_points(P.to_points(reports), store)
    return read_points_store(spark, store).select(*P.POINT_COLUMNS)


POINT_COLS_SQL = 'measurement, id, "time", lon, lat, "nbPeople", density, seq'

BACKFILL_POINTS_SQL = f"""
SELECT 'drone' AS measurement, CAST(id AS VARCHAR) AS id, event_time AS "time", lon, lat,
       CAST("nbPeople" AS BIGINT) AS "nbPeople",
       CAST("nbPeople" // NULLIF(surface, 0) AS BIGINT) AS density, seq
FROM ({archive_reports_sql()}) a
WHERE id IS NOT NULL AND event_time IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
  AND "nbPeople" // NULLIF(surface, 0) IS NOT NULL
"""


def dedupe_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The points table with repeated writes settled: last write wins."""
    return P.dedupe_points(read_table(spark, tables_dir, "points"))


def settled_points_sql(source: str = "points") -> str:
    return f"""
SELECT {POINT_COLS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY measurement, id, "time" ORDER BY seq DESC) AS rn
  FROM {source}) s
WHERE rn = 1
"""


DEDUPE_POINTS_SQL = settled_points_sql()


def latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each drone's newest point."""
    use_utc(spark)
    return P.latest_state(read_table(spark, tables_dir, "points"))


def latest_state_sql(source: str = "points") -> str:
    return f"""
SELECT id, "time", lat, lon, "nbPeople", density FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY "time" DESC, seq DESC) AS rn
  FROM {source} WHERE measurement = 'drone') s
WHERE rn = 1
"""


LATEST_STATE_SQL = latest_state_sql()


def status_board(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPLAY_AS_OF,
    lookback_seconds: int = LOOKBACK_SECONDS,
) -> DataFrame:
    """The live map's drone list at ``as_of``: display labels for every drone
    seen in the trailing window."""
    use_utc(spark)
    recent = P.recent_points(read_table(spark, tables_dir, "points"), as_of, lookback_seconds)
    return P.status_board(P.latest_state(recent))


def _ties_up_sql(x: str, decimals: int) -> str:
    """The browser's toFixed in DuckDB: exact ties (``x * 2^(d+1)`` whole)
    round up, the rest follow the exact binary value."""
    scale, two = 10**decimals, 2 ** (decimals + 1)
    return (
        f"CASE WHEN {x} * {two} = floor({x} * {two}) "
        f"THEN printf('%.{decimals}f', ceil({x} * {scale}) / {scale}.0) "
        f"ELSE printf('%.{decimals}f', {x}) END"
    )


RECENT_POINTS_SQL = """(
  SELECT * FROM points
  WHERE "time" >= TIMESTAMPTZ '2024-03-28 23:00:00+00' AND "time" < TIMESTAMPTZ '2024-03-29 01:00:00+00')"""

STATUS_BOARD_SQL = f"""
SELECT id, CAST(TRY_CAST(id AS BIGINT) + 1 AS VARCHAR) AS label,
       strftime(timezone('UTC', "time"), '%Y-%m-%d') AS date,
       strftime(timezone('UTC', "time"), '%H:%M:%S') AS clock,
       {_ties_up_sql('abs(lat)', 1)} || '°' || CASE WHEN lat > 0 THEN 'N' ELSE 'S' END AS lat_label,
       CASE WHEN abs(lon) < 100 THEN {_ties_up_sql('abs(lon)', 1)} ELSE {_ties_up_sql('abs(lon)', 0)} END
         || CASE WHEN lon > 0 THEN '°E' ELSE '°W' END AS lon_label,
       "nbPeople" AS people,
       CASE WHEN density IS NULL THEN NULL ELSE printf('%.2f', CAST(density AS DOUBLE)) END AS density_label
FROM ({latest_state_sql(RECENT_POINTS_SQL)}) s
"""


def recent_points_long(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPLAY_AS_OF,
    lookback_seconds: int = LOOKBACK_SECONDS, name: str = DRONE_MEASUREMENT,
) -> DataFrame:
    """The live map's query: settled points of one measurement in the
    trailing window, one row per point and non-null field."""
    use_utc(spark)
    points = read_table(spark, tables_dir, "points")
    recent = P.filter_measurement(P.recent_points(points, as_of, lookback_seconds), name)
    long = P.points_to_long(P.dedupe_points(recent), ["measurement", "id", "time"], keep_nulls=False)
    return long.select(
        F.col("measurement").alias("_measurement"), "id", F.col("time").alias("_time"), "_field", "_value"
    )


def _long_sql(source: str, keys: str, include_nulls: bool) -> str:
    nulls = "INCLUDE NULLS" if include_nulls else "EXCLUDE NULLS"
    return f"""
SELECT {keys}, _field, _value
FROM (SELECT {keys}, CAST(lon AS DOUBLE) AS lon, CAST(lat AS DOUBLE) AS lat,
             CAST("nbPeople" AS DOUBLE) AS "nbPeople", CAST(density AS DOUBLE) AS density
      FROM ({source}) s) w
UNPIVOT {nulls} (_value FOR _field IN (lon, lat, "nbPeople", density))
"""


RECENT_DRONE_POINTS_SQL = """(
  SELECT * FROM points WHERE measurement = 'drone'
    AND "time" >= TIMESTAMPTZ '2024-03-28 23:00:00+00' AND "time" < TIMESTAMPTZ '2024-03-29 01:00:00+00')"""

RECENT_POINTS_LONG_SQL = f"""
SELECT measurement AS _measurement, id, "time" AS _time, _field, _value
FROM ({_long_sql(settled_points_sql(RECENT_DRONE_POINTS_SQL), 'measurement, id, "time"', False)}) l
"""


def points_to_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole points table as stored, one row per point and field, nulls
    included: four rows per point."""
    use_utc(spark)
    return P.points_to_long(
        read_table(spark, tables_dir, "points"), ["measurement", "id", "time", "seq"], keep_nulls=True
    )


POINTS_TO_LONG_SQL = _long_sql("SELECT * FROM points", 'measurement, id, "time", seq', True)


def new_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points the live loader makes from the report topic (each message once)."""
    reports = decode_envelope(read_messages(spark, tables_dir, "report_messages"), REPORT)
    return one_per_message(P.to_points(reports))


def upsert_points_store(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merge the points made from the report topic into a points store that
    starts as a copy of the points table; return the settled store.

    The merge reads only the dates that receive new points, appends what the
    store does not hold yet, and running it again changes nothing.
    """
    use_utc(spark)
    store = store or f"{run_dir(spark, 'points_store')}/points"
    write_points(read_table(spark, tables_dir, "points"), store)
    upsert_points(spark, store, new_points(spark, tables_dir))
    return P.dedupe_points(read_points_store(spark, store))


UPSERT_POINTS_STORE_SQL = settled_points_sql(f"""(
  SELECT {POINT_COLS_SQL} FROM points
  UNION ALL
  SELECT 'drone', CAST(id AS VARCHAR), event_time, lon, lat, CAST("nbPeople" AS BIGINT),
         CAST("nbPeople" // NULLIF(surface, 0) AS BIGINT), seq
  FROM ({decoded_reports_sql()}) r
  WHERE id IS NOT NULL AND event_time IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    AND "nbPeople" // NULLIF(surface, 0) IS NOT NULL)""")
