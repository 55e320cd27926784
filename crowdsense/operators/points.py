"""The time series: reports to points, settling repeated writes, the latest
state per drone, range reads and the long (one row per field) shape."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdsense.config import DRONE_MEASUREMENT, LOOKBACK_SECONDS
from crowdsense.functions.text import fixed2_half_up, fixed_ties_up
from crowdsense.operators.alerts import whole_density
from crowdsense.schemas import POINT_FIELDS, POINT_KEY

POINT_COLUMNS = ["measurement", "id", "time", "lon", "lat", "nbPeople", "density", "seq"]
STATE_COLUMNS = ["id", "time", "lat", "lon", "nbPeople", "density"]


def to_points(reports: DataFrame, measurement: str = DRONE_MEASUREMENT) -> DataFrame:
    """One point per usable report: id as text, time = event time, position,
    people and the whole-number density. Reports missing any of id, time,
    position or density (so also a zero surface) give no point."""
    points = reports.select(
        F.lit(measurement).alias("measurement"),
        F.col("id").cast("string").alias("id"),
        F.col("event_time").alias("time"),
        "lon", "lat",
        F.col("nbPeople").cast("bigint").alias("nbPeople"),
        whole_density().alias("density"),
        "seq",
    )
    usable = F.lit(True)
    for c in ("id", "time", "lon", "lat", "density"):
        usable = usable & F.col(c).isNotNull()
    return points.where(usable)


def rejected_reports(reports: DataFrame) -> DataFrame:
    """The reports ``to_points`` turns away, for the quarantine."""
    ok = (
        F.col("id").isNotNull() & F.col("event_time").isNotNull() & F.col("lat").isNotNull()
        & F.col("lon").isNotNull() & whole_density().isNotNull()
    )
    return reports.where(~ok)


def dedupe_points(points: DataFrame) -> DataFrame:
    """The last write wins for each (measurement, id, time): all columns of
    the row with the highest seq, nulls included.

    ``max_by`` per column keeps a fixed-width aggregation buffer, so the
    aggregation stays hash-based and combines before the shuffle. seq is
    unique per written row (equal seqs are verbatim copies), so every column
    comes from the same winning row.
    """
    return points.groupBy(*POINT_KEY).agg(
        *[F.max_by(c, "seq").alias(c) for c in POINT_FIELDS], F.max("seq").alias("seq")
    ).select(*POINT_COLUMNS)


def latest_state(points: DataFrame, measurement: str = DRONE_MEASUREMENT) -> DataFrame:
    """Each drone's newest point by (time, seq): a late point with an older
    time never wins, and nulls of the newest point stay null.

    Taking the maximum of (time, seq) directly equals settling repeated
    writes first and then taking the newest time, in one aggregation: the
    maximum of a struct led by (time, seq). It combines before the shuffle,
    so a drone with a third of all points still sends one row per task.
    """
    newest = (
        points.where(F.col("measurement") == measurement)
        .groupBy("id")
        .agg(F.max(F.struct("time", "seq", "lat", "lon", "nbPeople", "density")).alias("p"))
    )
    return newest.select("id", "p.time", "p.lat", "p.lon", "p.nbPeople", "p.density")


def in_utc(instant: dt.datetime) -> dt.datetime:
    """The instant with its zone; one without a zone is UTC. A literal without
    a zone would be read in the zone of the driver's clock."""
    return instant.replace(tzinfo=dt.timezone.utc) if instant.tzinfo is None else instant.astimezone(dt.timezone.utc)


def in_window(as_of: dt.datetime, lookback_seconds: int = LOOKBACK_SECONDS, column: str = "time") -> Column:
    """as_of - lookback <= time < as_of, as literals the scan can push down."""
    as_of = in_utc(as_of)
    start = as_of - dt.timedelta(seconds=lookback_seconds)
    return (F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(as_of))


def recent_points(
    points: DataFrame, as_of: dt.datetime, lookback_seconds: int = LOOKBACK_SECONDS
) -> DataFrame:
    """Points in the trailing window before ``as_of``. On a store partitioned
    by date, the date bounds prune every other day's files unread."""
    as_of = in_utc(as_of)
    cond = in_window(as_of, lookback_seconds)
    if "date" in points.columns:
        start = (as_of - dt.timedelta(seconds=lookback_seconds)).date()
        cond = cond & (F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(as_of.date()))
    return points.where(cond)


def filter_measurement(points: DataFrame, name: str = DRONE_MEASUREMENT) -> DataFrame:
    return points.where(F.col("measurement") == name)


def points_to_long(points: DataFrame, keys: list[str], keep_nulls: bool = True) -> DataFrame:
    """One row per point and field of lon, lat, nbPeople and density, the
    value as a double; the shape a time-series query returns."""
    wide = points.select(*keys, *[F.col(c).cast("double").alias(c) for c in POINT_FIELDS])
    long = wide.unpivot(keys, POINT_FIELDS, "_field", "_value")
    return long if keep_nulls else long.where(F.col("_value").isNotNull())


def points_to_wide(long: DataFrame, keys: tuple[str, ...] = tuple(POINT_KEY)) -> DataFrame:
    """Field rows back to wide points, paired on the key; unknown fields are
    ignored and a missing field stays null."""

    def field(name: str) -> Column:
        return F.max(F.when(F.col("_field") == name, F.col("_value")))

    return long.groupBy(*keys).agg(
        field("lon").alias("lon"),
        field("lat").alias("lat"),
        field("nbPeople").cast("bigint").alias("nbPeople"),
        field("density").cast("bigint").alias("density"),
    )


def status_board(state: DataFrame) -> DataFrame:
    """Display labels for each drone of the live map's list: id + 1, date,
    clock, coordinates to one decimal with a hemisphere letter (longitudes
    of magnitude 100 or more without decimals), people and density."""
    lat, lon = F.col("lat"), F.col("lon")
    abs_lon = F.abs(lon)
    lon_text = F.when(abs_lon < 100, fixed_ties_up(abs_lon, 1)).otherwise(fixed_ties_up(abs_lon, 0))
    return state.select(
        "id",
        (F.col("id").try_cast("bigint") + 1).cast("string").alias("label"),
        F.date_format("time", "yyyy-MM-dd").alias("date"),
        F.date_format("time", "HH:mm:ss").alias("clock"),
        F.concat(fixed_ties_up(F.abs(lat), 1), F.lit("°"), F.when(lat > 0, "N").otherwise("S")).alias("lat_label"),
        F.concat(lon_text, F.when(lon > 0, "°E").otherwise("°W")).alias("lon_label"),
        F.col("nbPeople").alias("people"),
        F.when(F.col("density").isNotNull(), fixed2_half_up("density")).alias("density_label"),
    )
