"""The points store: Parquet partitioned by the UTC date of each point.

The store only ever grows: merges append, and nothing is rewritten or
deleted. Readers settle repeated writes (``operators.points.dedupe_points``:
the highest seq wins per measurement, drone and second), so an appended
newer write supersedes an older one without touching it. ``compact_points``
writes a settled copy elsewhere when the superseded rows are no longer
wanted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdsense.operators.points import POINT_COLUMNS, dedupe_points
from crowdsense.schemas import POINT, POINT_KEY
from crowdsense.sources.sinks import write_points


def read_points_store(spark: SparkSession, store: str) -> DataFrame:
    """All points of the store, with the ``date`` partition column."""
    return spark.read.schema(POINT).parquet(store)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def upsert_points(spark: SparkSession, store: str, new_points: DataFrame) -> None:
    """Merge ``new_points`` into the store, the last write winning per
    measurement, drone and second.

    New points are checkpointed once to the shared checkpoint folder (they
    feed both the list of dates they touch and the merge, and may come from
    an expensive decode; a lost executor recomputes from the checkpoint).
    Points already stored are found by an anti-join on key and seq that reads
    only the touched dates (the semi-join on the partition column prunes the
    others), and only the rest is appended. Running the merge again appends
    nothing.
    """
    fresh = (
        new_points.select(*POINT_COLUMNS).withColumn("date", F.to_date("time")).dropDuplicates()
        .checkpoint(eager=True)
    )
    if _exists(spark, store):
        same = ["date", *POINT_KEY, "seq"]
        old = read_points_store(spark, store)
        touched = old.join(F.broadcast(fresh.select("date").distinct()), "date", "left_semi")
        fresh = fresh.join(touched.select(*same), same, "left_anti")
    write_points(fresh.select(*POINT_COLUMNS), store, mode="append")


def compact_points(spark: SparkSession, store: str, target: str) -> None:
    """Write the settled store (one row per measurement, drone and second) to
    ``target``, partitioned by date like the store."""
    write_points(dedupe_points(read_points_store(spark, store).select(*POINT_COLUMNS)), target)
