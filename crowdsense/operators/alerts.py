"""The alert rule, alert messages, and addressing alerts to chats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdsense.config import DENSITY_THRESHOLD
from crowdsense.functions.geo import sector

REPORTED = ["id", "timestamp", "lat", "lon", "nbPeople", "surface", "speed", "battery", "temperature"]


def density(people: str = "nbPeople", surface: str = "surface") -> Column:
    """People per square metre as a double; null when either is null or the
    surface is 0. Averages use this per-report ratio, not total people over
    total surface."""
    return F.try_divide(F.col(people), F.col(surface))


def whole_density(people: str = "nbPeople", surface: str = "surface") -> Column:
    """The same quotient truncated to a BIGINT, as the time series stores it."""
    return F.expr(f"{people} div nullif({surface}, 0)")


def with_density(reports: DataFrame) -> DataFrame:
    return reports.withColumn("density", density())


def detect_alerts(reports: DataFrame, threshold: float = DENSITY_THRESHOLD) -> DataFrame:
    """Reports whose density is strictly above the threshold. Every such
    report alerts: there is no suppression and no watermark."""
    return reports.where(F.col("density") > F.lit(threshold))


def with_sector(reports: DataFrame, box: tuple | None = None) -> DataFrame:
    return reports.withColumn("sector", sector("lat", "lon", box))


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Alert messages: key is the drone id as text, value the report fields
    and density as JSON. Null fields are left out of the JSON; only the nine
    named fields go in, so helper columns stay out."""
    body = F.struct(
        "id",
        "timestamp",
        F.when(
            F.col("lat").isNotNull() | F.col("lon").isNotNull(),
            F.struct("lat", "lon"),
        ).alias("pos"),
        "nbPeople", "surface", "speed", "battery", "temperature", "density",
    )
    columns = [F.col("id").cast("string").alias("key"), F.to_json(body).alias("value")]
    if "seq" in alerts.columns:
        columns.append(F.col("seq"))
    return alerts.select(*columns)


def usable_alerts(decoded_alerts: DataFrame) -> DataFrame:
    return decoded_alerts.where(~F.col("malformed"))


def route_alerts(alerts: DataFrame, routes: DataFrame) -> DataFrame:
    """Each alert once for every channel of its sector; alerts whose sector
    has no channel are dropped.

    Alerts fall in four sectors, so a shuffle join would put each sector in
    one task. The channels of a sector are gathered in one row, and Spark
    broadcasts these four rows.
    """
    channels = routes.where("destination is not null").groupBy("sector").agg(F.collect_set("destination").alias("destinations"))
    routed = alerts.join(channels.where(F.col("sector").isin("1", "2", "3", "4")).hint("broadcast"), "sector", "inner")
    return routed.withColumn("destination", F.explode("destinations")).drop("destinations")


def audit_alerts(reports: DataFrame, alerts: DataFrame, threshold: float = DENSITY_THRESHOLD) -> DataFrame:
    """Alerts that are missing, repeated or unexplained: every set of reported
    values for which the alert topic holds another number of alerts (found)
    than dangerous reports call for (expected).

    An alert answers a report if all nine reported values agree, null with
    null. ``reports`` has each message once; each alert counts.
    """
    called = detect_alerts(with_density(reports), threshold).select(*REPORTED, F.lit(1).alias("expected"), F.lit(0).alias("found"))
    sent = alerts.select(*REPORTED, F.lit(0).alias("expected"), F.lit(1).alias("found"))
    both = called.union(sent).groupBy(*REPORTED).agg(F.sum("expected").alias("expected"), F.sum("found").alias("found"))
    return both.where("expected <> found")


def fan_out_alerts(alerts: DataFrame, recipients: DataFrame) -> DataFrame:
    """One copy of each alert per recipient chat, whatever its sector. The
    copies are the output; Spark chooses how to make them."""
    return alerts.crossJoin(recipients.select("destination"))
