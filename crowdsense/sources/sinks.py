"""Writers for the archive, the points store and versioned state tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdsense.config import SEQ_STRIDE


def append_archive(lines: DataFrame, archive_dir: str) -> str:
    """Append report lines to the JSON Lines archive and return the folder
    this run wrote.

    Each run writes its own subfolder, so a run's lines can be read back
    alone; readers of the whole archive read every subfolder.
    """
    target = f"{archive_dir.rstrip('/')}/run={uuid.uuid4().hex}"
    lines.write.mode("append").json(target)
    return target


def write_archive_days(reports: DataFrame, target: str) -> None:
    """Write repaired archive reports to a new folder, split by ``day``."""
    reports.hint("rebalance", "day").write.partitionBy("day").parquet(target)


def write_points(points: DataFrame, store: str, mode: str = "append") -> None:
    """Write points partitioned by the UTC date of their time, so readers of a
    time range skip other dates without opening them. Rows are first gathered
    by date, large dates in several parts, so that files are few and even."""
    (
        points.withColumn("date", F.to_date("time"))
        .hint("rebalance", "date")
        .write.mode(mode)
        .partitionBy("date")
        .parquet(store)
    )


def write_topic(messages: DataFrame, sink: str, topic: str, **kafka_options: str) -> None:
    """Publish key/value messages: to Kafka when ``sink == "kafka"``, else
    append them to a Parquet folder of Kafka's row layout, where each message's
    seq gives its partition and offset."""
    rows = messages.withColumn("key", F.col("key").cast("binary")).withColumn(
        "value", F.col("value").cast("binary")
    )
    if sink == "kafka":
        rows.select("key", "value").write.format("kafka").option("topic", topic).options(**kafka_options).save()
    else:
        rows.select(
            "key", "value", F.lit(topic).alias("topic"),
            F.expr(f"seq div {SEQ_STRIDE}").cast("int").alias("partition"), (F.col("seq") % SEQ_STRIDE).alias("offset"),
            F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
        ).write.mode("append").parquet(sink)
