"""What the history of reports tells about crowds, flights and coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdsense.config import HEAT_CELL, LAT_MAX, LAT_MIN, LON_MAX, LON_MIN, SEQ_STRIDE, saved
from crowdsense.functions.geo import cell_index
from crowdsense.operators.messages import decode_envelope, one_per_message
from crowdsense.operators.sequences import neighbours, with_piece, with_session
from crowdsense.schemas import REPORT

INCIDENT_QUIET = 600  # seconds without an alert that end an incident
FLIGHT_PAUSE = 300  # seconds without a report that end a flight
EARTH_RADIUS = 6_371_000.0  # metres
OFFSETS_AT_ONCE = 1_000_000  # of a topic partition, looked at by one task
# Map cells of the monitored box.
AREA_CX, AREA_CY = (456, 477), (9764, 9777)


def crowd_incidents(alerts: DataFrame, quiet: int = INCIDENT_QUIET, cell: float = HEAT_CELL) -> DataFrame:
    """Alerts (id, event_time, lat, lon, density) of a map cell joined into
    incidents: each comes at most ``quiet`` seconds after the one before,
    whichever drone reports it. Alerts without a time or a position are left
    out; those without an id count, but not as a drone."""
    place = ["cx", "cy"]
    alerts = alerts.dropna(subset=["event_time", "lat", "lon"])
    alerts = alerts.select(cell_index("lon", cell).alias("cx"), cell_index("lat", cell).alias("cy"), "event_time", "id", "density")
    pieces = with_piece(alerts, place, quiet, ["event_time"]).groupBy(*place, "hour", "piece").agg(
        F.min("event_time").alias("started"), F.max("event_time").alias("ended"), F.count("*").alias("alerts"),
        F.collect_set("id").alias("drones"), F.max("density").alias("peak_density"),
    )
    return with_session(pieces, place, quiet).groupBy(*place, "session").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("alerts").alias("alerts"),
        F.size(F.array_distinct(F.flatten(F.collect_list("drones")))).cast("bigint").alias("drones"),
        F.max("peak_density").alias("peak_density"),
    ).drop("session")


def metres_between(a: str, b: str) -> Column:
    """Great-circle distance of two structs with lat and lon in degrees."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(f"{p}.{c}") for p in (a, b) for c in ("lat", "lon"))
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))


def in_box() -> Column:
    return F.col("lat").between(LAT_MIN, LAT_MAX) & F.col("lon").between(LON_MIN, LON_MAX)


def area_cell(cell: float = HEAT_CELL) -> list[Column]:
    """cx and cy of the map cell of a position in the monitored box; one on
    the box's edge belongs to the cell next to it."""
    return [F.greatest(F.lit(lo), F.least(F.lit(hi), cell_index(c, cell))).cast("bigint").alias(name)
            for c, name, (lo, hi) in (("lon", "cx", AREA_CX), ("lat", "cy", AREA_CY))]


def drone_flights(reports: DataFrame, pause: int = FLIGHT_PAUSE) -> DataFrame:
    """Reports (seq, id, event_time, lat, lon, battery) of each drone split
    where more than ``pause`` seconds pass without one: when each flight began
    and ended, its reports, the metres flown between positions in the
    monitored box, and the battery of its first and last report."""
    reports = reports.dropna(subset=["id", "event_time"]).withColumn("at", F.when(in_box(), F.struct("lat", "lon")))
    piece, order = ["id", "hour", "piece"], F.struct("event_time", "seq")
    so_far = Window.partitionBy(*piece).orderBy("event_time", "seq").rowsBetween(Window.unboundedPreceding, -1)
    reports = with_piece(reports, ["id"], pause, ["event_time", "seq"]).withColumn("from", F.last("at", ignorenulls=True).over(so_far))
    placed = F.when(F.col("at").isNotNull(), order)
    pieces = reports.groupBy(*piece).agg(
        F.min("event_time").alias("started"), F.max("event_time").alias("ended"), F.count("*").alias("reports"),
        F.sum(metres_between("from", "at")).alias("metres"), F.min_by("at", placed).alias("first_at"), F.max_by("at", placed).alias("last_at"),
        F.min_by("battery", order).alias("first_battery"), F.max_by("battery", order).alias("last_battery"),
    )
    # From hour to hour a flight goes on where the last piece with a position ended.
    before = Window.partitionBy("id", "session").orderBy("started").rowsBetween(Window.unboundedPreceding, -1)
    pieces = with_session(pieces, ["id"], pause).withColumn("from", F.last("last_at", ignorenulls=True).over(before))
    return pieces.groupBy("id", "session").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("reports").alias("reports"),
        (F.coalesce(F.sum("metres"), F.lit(0.0)) + F.coalesce(F.sum(metres_between("from", "first_at")), F.lit(0.0))).alias("distance_m"),
        F.min_by("first_battery", "started").alias("first_battery"), F.max_by("last_battery", "started").alias("last_battery"),
    ).drop("session")


def report_lateness(messages: DataFrame) -> DataFrame:
    """How many seconds each report message with an id and a readable time
    lies behind the newest report of its drone that had arrived by then.
    Messages arrive by send time, then seq; copies of one count once."""
    decoded = decode_envelope(messages.withColumnRenamed("timestamp", "arrived"), REPORT, keep=("arrived",))
    # Saved before anything is filtered, so that each message is decoded just once.
    arrivals = saved(one_per_message(decoded.select("seq", "id", "arrived", "event_time")))
    arrivals = arrivals.where("id is not null and event_time is not null").withColumn("hour", F.date_trunc("hour", "arrived"))
    newest = F.max("event_time").over(Window.partitionBy("id", "hour").orderBy("arrived", "seq"))
    # Earlier hours count with their newest report alone.
    earlier = F.max("newest").over(Window.partitionBy("id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    hours = arrivals.groupBy("id", "hour").agg(F.max("event_time").alias("newest")).select("id", "hour", earlier.alias("earlier"))
    found = arrivals.withColumn("newest", newest).join(hours, ["id", "hour"])
    found = found.withColumn("newest_event_time", F.greatest("newest", "earlier"))
    late = F.unix_seconds("newest_event_time") - F.unix_seconds("event_time")
    return found.select("seq", "id", "event_time", "newest_event_time", late.alias("late_seconds"))


def archive_gaps(reports: DataFrame) -> DataFrame:
    """Ranges of offsets missing between the lowest and the highest archived
    one of each topic partition, with the event time of the reports on either
    side. ``reports`` has seq and event_time; repeated ones make no gap."""
    partition = F.expr(f"cast(seq div {SEQ_STRIDE} as int)").alias("partition")
    rows = reports.where("seq is not null").select(partition, "seq", "event_time")
    found = neighbours(rows, ["partition"], F.expr(f"seq div {OFFSETS_AT_ONCE}"), ["seq", "event_time"])
    found = found.where("after.seq - before.seq > 1")
    return found.select(
        "partition", (F.col("before.seq") % SEQ_STRIDE + 1).alias("first_offset"), (F.col("after.seq") % SEQ_STRIDE - 1).alias("last_offset"),
        (F.col("after.seq") - F.col("before.seq") - 1).alias("missing"),
        F.col("before.event_time").alias("time_before"), F.col("after.event_time").alias("time_after"),
    )


def coverage_gaps(reports: DataFrame, cell: float = HEAT_CELL) -> DataFrame:
    """For every map cell of the monitored box, how many reports (event_time,
    lat, lon) came from it, when the last one did, and the longest stretch
    without one, the earliest of equally long ones. Time counts from the first
    to the last report anywhere. Positions on the box's edge belong to the
    cell next to it. Without any reports the stretches are null."""
    place = ["cx", "cy"]
    reports = reports.dropna(subset=["event_time", "lat", "lon"]).withColumn("t", F.unix_seconds("event_time"))
    visits = reports.where(in_box()).select(*area_cell(cell), "t").groupBy(*place, "t").agg(F.count("*").alias("n"))
    between = neighbours(visits, place, F.expr("t div 3600"), ["t"]).where("before is not null")
    # Longest first, then earliest, is the order of (length, -start).
    longest = between.groupBy(*place).agg(F.max(F.expr("struct(after.t - before.t as length, -before.t as start)")).alias("inner"))
    seen = visits.groupBy(*place).agg(F.sum("n").alias("reports"), F.min("t").alias("first"), F.max("t").alias("last"))
    span = reports.agg(F.min("t").alias("begin"), F.max("t").alias("end"))
    area = span.withColumn("cx", F.expr("explode(sequence({}L, {}L))".format(*AREA_CX)))
    area = area.withColumn("cy", F.expr("explode(sequence({}L, {}L))".format(*AREA_CY)))
    found = area.join(seen, place, "left").join(longest, place, "left")
    ends = "struct(coalesce(first, end) - begin as length, -begin as start)", "struct(end - coalesce(last, begin) as length, -coalesce(last, begin) as start)"
    found = found.withColumn("gap", F.greatest("inner", *map(F.expr, ends)))
    return found.select(
        *place, F.coalesce("reports", F.lit(0)).alias("reports"), F.timestamp_seconds("last").alias("last_seen"),
        F.expr("timestamp_seconds(-gap.start)").alias("gap_start"), F.expr("timestamp_seconds(gap.length - gap.start)").alias("gap_end"),
    )
