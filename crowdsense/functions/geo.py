"""Positions to sectors and map cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crowdsense.config import HEAT_CELL, LAT_MAX, LAT_MIN, LON_MAX, LON_MIN


def midlines(
    lat_min: float = LAT_MIN, lat_max: float = LAT_MAX, lon_min: float = LON_MIN, lon_max: float = LON_MAX
) -> tuple[float, float]:
    """The box's middle latitude and longitude, computed in doubles."""
    return lat_min + (lat_max - lat_min) / 2, lon_min + (lon_max - lon_min) / 2


def sector(lat: Column | str = "lat", lon: Column | str = "lon", box: tuple | None = None) -> Column:
    """Quadrant of the box as text: '1' south-west, '2' south-east,
    '3' north-west, '4' north-east.

    A point on a midline goes south or west; points outside the box still get
    a quadrant; a null coordinate gives null.
    """
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    mid_lat, mid_lon = midlines(*box) if box else midlines()
    quadrant = (
        F.lit(1)
        + F.when(lon > F.lit(mid_lon), 1).otherwise(0)
        + F.when(lat > F.lit(mid_lat), 2).otherwise(0)
    )
    return F.when(lat.isNotNull() & lon.isNotNull(), quadrant.cast("string"))


def cell_index(coord: Column | str, cell: float = HEAT_CELL) -> Column:
    """Grid index of a coordinate: floor(coord / cell), the quotient in doubles."""
    coord = F.col(coord) if isinstance(coord, str) else coord
    return F.floor(coord / F.lit(float(cell))).cast("bigint")
