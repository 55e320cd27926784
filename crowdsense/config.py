"""Defaults shared by every job, and session helpers.

Every value here is a default: the operators take each one as a parameter.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Alert rule: a report alerts when people per square metre is strictly above this.
DENSITY_THRESHOLD = 7

# Monitored box in degrees: latitude 48.82 to 48.89, longitude 2.28 to 2.39.
LAT_MIN, LAT_MAX = 48.82, 48.89
LON_MIN, LON_MAX = 2.28, 2.39

# Wire clock format of a report, and the ISO-8601 fallback with a zone.
WIRE_TIME_PATTERN = "dd/MM/yy HH:mm:ss"
ISO_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"

# A message's seq is partition * SEQ_STRIDE + offset.
SEQ_STRIDE = 10**12

# Live map: trailing window, heat-grid cell in degrees, smoothing radius in
# cells, colour bands, and the refresh period.
LOOKBACK_SECONDS = 2 * 3600
HEAT_CELL = 0.005
HEAT_RADIUS = 2
HEAT_BANDS = 5
REFRESH_EVERY = "60 seconds"

# Points written by the live loader carry this measurement name.
DRONE_MEASUREMENT = "drone"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: clock text is read, and dates are cut, in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job state.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder;
    the cluster names it, so every executor reaches it and it outlives a lost
    executor. Only a local-mode session without one gets a private folder.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="crowdsense-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/crowdsense/{job}/{uuid.uuid4().hex}"


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once into the cluster's shared checkpoint folder, so
    that later steps, and retries after a lost executor, start from there."""
    spark = df.sparkSession
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()
