"""Heat grid, smoothing, scale and the minute-by-minute history."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crowdsense.operators import heatmap as H
from crowdsense.plans import heatmap as P
from crowdsense.schemas import POINT
from tests.oracle import compare_with_sql, same_rows


def points(spark):
    t = dt.datetime(2024, 3, 1, 10, 0, 0)
    rows = [
        ("drone", "1", t, 2.3001, 48.8501, 10, 7, 1),
        ("drone", "1", t, 2.3001, 48.8501, 10, 9, 2),  # a later write of the same second
        ("drone", "2", t + dt.timedelta(seconds=59), 2.3002, 48.8502, 5, 3, 3),
        ("drone", "3", t + dt.timedelta(minutes=1), 2.38, 48.83, 5, None, 4),
        ("drone", "4", t + dt.timedelta(minutes=5, seconds=1), -0.26, 47.7, 5, 2, 5),
        ("calibration", "5", t, 2.3, 48.85, 5, 100, 6),
    ]
    return spark.createDataFrame(rows, POINT)


def test_grid_counts_settled_drone_points(spark):
    grid = {(r.cx, r.cy): r for r in H.heat_grid(H.heat_points(points(spark))).collect()}
    assert grid[(460, 9770)].heat == 12 and grid[(460, 9770)].points == 2
    assert (-52, 9540) in grid
    assert sum(r.points for r in grid.values()) == 3


def test_smoothing_conserves_heat(spark):
    grid = H.heat_grid(H.heat_points(points(spark)))
    smooth = H.heat_smooth(grid, 2)
    total_in = grid.agg(F.sum("heat")).first()[0]
    total_out = smooth.agg(F.sum("heat")).first()[0]
    assert total_out == pytest.approx(total_in)
    assert smooth.count() == 2 * 25


def test_scale_bands(spark):
    scaled = H.heat_scale(H.heat_smooth(H.heat_grid(H.heat_points(points(spark)))))
    rows = scaled.collect()
    assert all(0.0 <= r.intensity <= 1.0 for r in rows)
    hottest = max(rows, key=lambda r: r.heat)
    assert hottest.band == 4 and hottest.intensity == 1.0
    assert min(rows, key=lambda r: r.heat).band == 0


def test_sliding_windows_equal_copying_each_point(spark):
    settled = H.heat_points(points(spark))
    fast = H.sliding_heat_grids(settled, 7200)
    first = (F.floor(F.unix_seconds("time") / 60) + 1).cast("bigint")
    slow = (
        settled.select(
            F.explode(F.sequence(first, first + 119)).alias("m"),
            H.cell_index("lon").alias("cx"), H.cell_index("lat").alias("cy"), "density",
        )
        .groupBy(F.timestamp_seconds(F.col("m") * 60).alias("window_end"), "cx", "cy")
        .agg(F.sum("density").cast("bigint").alias("heat"), F.count(F.lit(1)).alias("points"))
    )
    assert same_rows(fast, slow)
    assert fast.agg(F.sum("points")).first()[0] == 120 * settled.count()


def test_jobs_match_sql(spark, sf01):
    for job, sql in [
        (P.heat_grid, P.HEAT_GRID_SQL),
        (P.heat_smooth, P.HEAT_SMOOTH_SQL),
        (P.heat_scale, P.HEAT_SCALE_SQL),
        (P.live_map_refresh, P.LIVE_MAP_REFRESH_SQL),
        (P.heat_map_sliding_windows, P.HEAT_MAP_SLIDING_WINDOWS_SQL),
        (P.archive_heat_map, P.ARCHIVE_HEAT_MAP_SQL),
    ]:
        assert compare_with_sql(job(spark, sf01), sf01, sql) > 0
