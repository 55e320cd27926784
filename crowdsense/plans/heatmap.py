"""Heat-map jobs: the raw grid, smoothing, the colour scale, one live-map
refresh, the minute-by-minute history and the archive-wide map."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from crowdsense.config import HEAT_BANDS, HEAT_CELL, HEAT_RADIUS, LOOKBACK_SECONDS, use_utc
from crowdsense.operators import heatmap as H
from crowdsense.operators.archive import archive_reports
from crowdsense.operators.points import recent_points, to_points
from crowdsense.plans.timeseries import BACKFILL_POINTS_SQL, REPLAY_AS_OF, settled_points_sql
from crowdsense.sources.tables import read_archive, read_table, table_path


def heat_grid(spark: SparkSession, tables_dir: str, cell: float = HEAT_CELL) -> DataFrame:
    """Density summed per map cell over every settled drone point."""
    use_utc(spark)
    return H.heat_grid(H.heat_points(read_table(spark, tables_dir, "points")), cell)


def heat_grid_sql(points_sql: str) -> str:
    return f"""
SELECT CAST(floor(lon / 0.005::DOUBLE) AS BIGINT) AS cx, CAST(floor(lat / 0.005::DOUBLE) AS BIGINT) AS cy,
       CAST(sum(density) AS BIGINT) AS heat, count(*) AS points
FROM ({points_sql}) p
WHERE measurement = 'drone' AND density IS NOT NULL
GROUP BY 1, 2
"""


def heat_smooth_sql(grid_sql: str) -> str:
    return f"""
SELECT g.cx + dx.o AS cx, g.cy + dy.o AS cy,
       CAST(sum(g.heat * (3 - abs(dx.o)) * (3 - abs(dy.o))) AS DOUBLE) / 81.0 AS heat
FROM ({grid_sql}) g, (SELECT range AS o FROM range(-2, 3)) dx, (SELECT range AS o FROM range(-2, 3)) dy
GROUP BY 1, 2
"""


def heat_scale_sql(smooth_sql: str) -> str:
    return f"""
WITH s AS ({smooth_sql}), b AS (SELECT min(heat) AS lo, max(heat) AS hi FROM s)
SELECT cx, cy, heat,
       CASE WHEN hi = lo THEN 0.0 ELSE (ln(1 + heat) - ln(1 + lo)) / (ln(1 + hi) - ln(1 + lo)) END AS intensity,
       CAST(least(4, floor(5 * CASE WHEN hi = lo THEN 0.0
                              ELSE (ln(1 + heat) - ln(1 + lo)) / (ln(1 + hi) - ln(1 + lo)) END)) AS INTEGER) AS band
FROM s, b
"""


HEAT_GRID_SQL = heat_grid_sql(settled_points_sql())


def heat_smooth(spark: SparkSession, tables_dir: str, radius: int = HEAT_RADIUS) -> DataFrame:
    """The grid spread over nearby cells; total heat is conserved."""
    return H.heat_smooth(heat_grid(spark, tables_dir), radius)


HEAT_SMOOTH_SQL = heat_smooth_sql(HEAT_GRID_SQL)


def heat_scale(spark: SparkSession, tables_dir: str, bands: int = HEAT_BANDS) -> DataFrame:
    """Smoothed heat on a log scale with five colour bands."""
    return H.heat_scale(heat_smooth(spark, tables_dir), bands)


HEAT_SCALE_SQL = heat_scale_sql(HEAT_SMOOTH_SQL)


def live_map_refresh(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPLAY_AS_OF,
    lookback_seconds: int = LOOKBACK_SECONDS,
) -> DataFrame:
    """One refresh of the live heat map at ``as_of`` over the trailing window.
    The time bounds reach the scan, and on a date-partitioned store they
    prune other days unread."""
    use_utc(spark)
    recent = recent_points(read_table(spark, tables_dir, "points"), as_of, lookback_seconds)
    return H.heat_map(recent)


LIVE_MAP_REFRESH_SQL = heat_scale_sql(heat_smooth_sql(heat_grid_sql(settled_points_sql(
    "(SELECT * FROM points WHERE \"time\" >= TIMESTAMPTZ '2024-03-28 23:00:00+00' "
    "AND \"time\" < TIMESTAMPTZ '2024-03-29 01:00:00+00')"
))))


def heat_map_sliding_windows(
    spark: SparkSession, tables_dir: str, lookback_seconds: int = LOOKBACK_SECONDS, cell: float = HEAT_CELL
) -> DataFrame:
    """The trailing heat grid at every whole minute over the whole span."""
    use_utc(spark)
    return H.sliding_heat_grids(H.heat_points(read_table(spark, tables_dir, "points")), lookback_seconds, cell)


HEAT_MAP_SLIDING_WINDOWS_SQL = f"""
SELECT to_timestamp((CAST(floor(epoch("time") / 60) AS BIGINT) + 1 + k.range) * 60) AS window_end,
       CAST(floor(lon / 0.005::DOUBLE) AS BIGINT) AS cx, CAST(floor(lat / 0.005::DOUBLE) AS BIGINT) AS cy,
       CAST(sum(density) AS BIGINT) AS heat, count(*) AS points
FROM ({settled_points_sql()}) p, range(0, 120) k
WHERE measurement = 'drone' AND density IS NOT NULL
GROUP BY 1, 2, 3
"""


def archive_heat_map(
    spark: SparkSession, tables_dir: str, cell: float = HEAT_CELL, radius: int = HEAT_RADIUS, bands: int = HEAT_BANDS
) -> DataFrame:
    """The heat map over every point the archive yields, for planning."""
    use_utc(spark)
    # Copies of an archive line become copies of one point, which settling
    # the points collapses anyway; no separate pass over the archive is needed.
    reports = archive_reports(read_archive(spark, table_path(tables_dir, "report_archive")), settle=False)
    return H.heat_map(to_points(reports), cell, radius, bands)


ARCHIVE_HEAT_MAP_SQL = heat_scale_sql(heat_smooth_sql(heat_grid_sql(settled_points_sql(
    f"({BACKFILL_POINTS_SQL})"
))))
