"""Per-drone tables kept current while data streams in: the latest state
and the drone statistics. Both hold one row per drone, so their state stays
small however much data arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crowdsense.config import DRONE_MEASUREMENT
from crowdsense.operators.alerts import density
from crowdsense.operators.messages import decode_envelope, one_per_message
from crowdsense.operators.points import STATE_COLUMNS, latest_state
from crowdsense.operators.stats import order_key
from crowdsense.schemas import REPORT
from crowdsense.streaming.common import (
    newest_versions,
    read_latest,
    settle_copies,
    start_stream,
    version_number,
    with_trigger,
    write_version,
)


def stream_latest_state(
    spark: SparkSession,
    points: DataFrame,
    state_table: str,
    checkpoint: str,
    measurement: str = DRONE_MEASUREMENT,
    trigger: str | None = None,
) -> StreamingQuery:
    """Keep each drone's newest point by (time, seq), in any arrival order.

    A streaming aggregation holds the running maximum per drone, so a point
    that arrives late with an older time changes nothing and needs no
    watermark. After each micro-batch the whole table (one row per drone) is
    written as a new version named after the batch id; a replayed batch
    whose version is complete writes nothing, and readers always see a
    complete table.
    """
    newest = latest_state(points, measurement)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_version(batch.select(*STATE_COLUMNS), state_table, batch_id)

    writer = (
        newest.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, trigger).start()


def read_state(spark: SparkSession, state_table: str) -> DataFrame:
    return read_latest(spark, state_table)


def _partial_aggregates() -> list:
    """Running per-drone sums, counts and maxima, mergeable across batches."""
    return [
        F.sum("density").alias("sum_density"), F.count("density").alias("n_density"),
        F.max("temperature").alias("max_temperature"),
        F.sum("temperature").alias("sum_temperature"), F.count("temperature").alias("n_temperature"),
        F.sum("speed").alias("sum_speed"), F.count("speed").alias("n_speed"),
    ]


def _partial_stats(reports: DataFrame) -> DataFrame:
    key = order_key("time")
    return reports.where(F.col("id").isNotNull()).groupBy("id").agg(
        *_partial_aggregates(),
        F.max_by(F.struct(key.alias("k"), "battery", "lon", "lat"), key).alias("last"),
        F.min_by(F.struct(key.alias("k"), "lon", "lat"), key).alias("first"),
    )


def _merge(old: DataFrame, new: DataFrame) -> DataFrame:
    """Combine two partial-statistics tables drone by drone."""
    o, n = old.alias("o"), new.alias("n")
    joined = o.join(n, F.col("o.id") == F.col("n.id"), "full_outer")

    def add(c):
        return (F.coalesce(F.col(f"o.{c}"), F.lit(0)) + F.coalesce(F.col(f"n.{c}"), F.lit(0))).alias(c)

    def pick(c, later):
        a, b = F.col(f"o.{c}"), F.col(f"n.{c}")
        better = b.k > a.k if later else b.k < a.k
        return (
            F.when(a.isNull() | a.k.isNull(), b)
            .when(b.isNull() | b.k.isNull(), a)
            .when(better, b)
            .otherwise(a)
            .alias(c)
        )

    return joined.select(
        F.coalesce(F.col("o.id"), F.col("n.id")).alias("id"),
        add("sum_density"), add("n_density"),
        F.greatest(F.col("o.max_temperature"), F.col("n.max_temperature")).alias("max_temperature"),
        add("sum_temperature"), add("n_temperature"), add("sum_speed"), add("n_speed"),
        pick("last", True), pick("first", False),
    )


def finish_stats(partial: DataFrame) -> DataFrame:
    """Partial statistics to the drone_statistics columns."""
    def mean(s, n):
        return F.when(F.col(n) > 0, F.col(s).cast("double") / F.col(n))

    return partial.select(
        "id",
        mean("sum_density", "n_density").alias("avg_density"),
        "max_temperature",
        mean("sum_temperature", "n_temperature").alias("avg_temperature"),
        F.when(F.col("last.k").isNotNull(), F.col("last.battery")).alias("last_battery"),
        mean("sum_speed", "n_speed").alias("avg_speed"),
        F.when(F.col("first.k").isNotNull(), F.col("first.lon")).alias("first_lon"),
        F.when(F.col("first.k").isNotNull(), F.col("first.lat")).alias("first_lat"),
        F.when(F.col("last.k").isNotNull(), F.col("last.lon")).alias("last_lon"),
        F.when(F.col("last.k").isNotNull(), F.col("last.lat")).alias("last_lat"),
    )


def stream_drone_statistics(
    spark: SparkSession,
    messages: DataFrame,
    stats_table: str,
    checkpoint: str,
    trigger: str | None = None,
    settle: bool = False,
) -> StreamingQuery:
    """Keep per-drone statistics current while report messages stream in.

    Each micro-batch is decoded, copies of a message are settled, and its
    per-drone partial aggregates (sums, counts, maxima and the first and last
    report by (event_time, seq)) are merged into the previous version of the
    table, which is written as a new version named after the batch id. A
    late report only becomes a drone's last if its (event_time, seq) is
    greater. A replayed batch whose version is complete writes nothing, so
    it is safe to repeat. ``settle`` drops copies of a message that a
    replayed export spreads over several batches.
    """
    reports = settle_copies(decode_envelope(messages, REPORT).withColumn("density", density()), settle)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = _partial_stats(one_per_message(batch))
        previous = _previous_version(spark, stats_table, batch_id)
        merged = fresh if previous is None else _merge(spark.read.parquet(previous), fresh)
        write_version(merged, stats_table, batch_id)

    writer = reports.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return start_stream(spark, writer, trigger)


def _previous_version(spark: SparkSession, table: str, batch_id: int) -> str | None:
    return next((v for v in newest_versions(spark, table) if version_number(v) < batch_id), None)


def read_stream_stats(spark: SparkSession, stats_table: str) -> DataFrame:
    """The current drone statistics from the newest version."""
    return finish_stats(read_latest(spark, stats_table))

