"""Archive lines, archive reports, and archived reports back to messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdsense.functions.clock import event_time, wire_clock
from crowdsense.operators.alerts import density
from crowdsense.operators.messages import one_per_message

ARCHIVE_LINE_COLUMNS = [
    "seq", "id", "timestamp", "pos", "nbPeople", "surface", "speed", "battery", "temperature",
]


def position(lat: str = "lat", lon: str = "lon") -> Column:
    """``pos`` as the wire nests it; null when both coordinates are missing."""
    return F.when(
        F.col(lat).isNotNull() | F.col(lon).isNotNull(), F.struct(F.col(lat).alias("lat"), F.col(lon).alias("lon"))
    )


def archive_lines(decoded_reports: DataFrame) -> DataFrame:
    """Decoded reports in the archive's shape: seq, then the report with
    ``pos`` nested. Malformed reports are archived too, with their nulls."""
    return decoded_reports.select(
        "seq", "id", "timestamp", position().alias("pos"), "nbPeople", "surface",
        "speed", "battery", "temperature",
    )


def archive_reports(archive: DataFrame, settle: bool = True) -> DataFrame:
    """Archive rows as reports: rows without seq are unreadable lines and are
    skipped, repeated lines count once (unless ``settle`` is off, for callers
    that settle fewer rows later), and each report gets its event time,
    lifted position and density."""
    rows = archive.where(F.col("seq").isNotNull()).select(
        "seq", "id", "timestamp",
        F.col("pos.lat").alias("lat"), F.col("pos.lon").alias("lon"),
        "nbPeople", "surface", "speed", "battery", "temperature",
    )
    rows = rows.withColumn("event_time", event_time("timestamp")).withColumn("density", density())
    return one_per_message(rows) if settle else rows


def repair_archive(archive: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(reports, unreadable lines) of an archive to which repeated runs may
    have appended the same messages: each report once, as archived, with
    ``day``, the UTC date of its event time or null. Repairing it again
    changes nothing."""
    rows = archive.select(*ARCHIVE_LINE_COLUMNS)
    known = one_per_message(rows.where("seq is not null"))
    return known.withColumn("day", F.to_date(event_time("timestamp"))), rows.where("seq is null")


def publish_reports(archive: DataFrame) -> DataFrame:
    """Archived reports as report messages: a random UUID key and the report
    as JSON with the clock in wire format. Reports without an id or a
    readable time are not published; null fields are left out of the JSON."""
    reports = archive_reports(archive).where(
        F.col("id").isNotNull() & F.col("event_time").isNotNull()
    )
    body = F.struct(
        "id",
        wire_clock("event_time").alias("timestamp"),
        position().alias("pos"),
        "nbPeople", "surface", "speed", "battery", "temperature",
    )
    return reports.select("seq", F.expr("uuid()").alias("key"), F.to_json(body).alias("value"))
