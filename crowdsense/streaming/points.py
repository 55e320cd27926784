"""Report topic to the points store, continuously."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from crowdsense.functions.decode import value_text
from crowdsense.operators.messages import decode_envelope
from crowdsense.operators.points import POINT_COLUMNS, rejected_reports, to_points
from crowdsense.schemas import POINT, REPORT
from crowdsense.sources.tables import read_topic_stream
from crowdsense.streaming.common import settle_copies, start_stream


def stream_points(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    rejects: str | None = None,
    trigger: str | None = None,
    source_options: dict | None = None,
    settle: bool = False,
) -> list[StreamingQuery]:
    """Load every usable report as a point, partitioned by UTC date; rejected
    reports go to ``rejects`` when given, with their raw text. ``settle`` drops
    copies of a message in replayed exports.

    Points are written by the executors through the file sink, whose log
    makes each micro-batch land exactly once across restarts. Readers of the
    store settle repeated writes, so a replayed report changes nothing.
    """
    reports = decode_envelope(read_topic_stream(spark, source, **(source_options or {})), REPORT, keep=("value",))
    points = settle_copies(to_points(reports), settle).withColumn("date", F.to_date("time"))
    writer = (
        points.writeStream.format("parquet")
        .option("path", store)
        .option("checkpointLocation", f"{checkpoint}/points")
        .partitionBy("date")
        .outputMode("append")
    )
    queries = [start_stream(spark, writer, trigger)]
    if rejects:
        rejected = rejected_reports(reports).select(
            "seq", "id", "timestamp", "lat", "lon", "nbPeople", "surface", "event_time",
            value_text().alias("raw"),
        )
        reject_writer = (
            settle_copies(rejected, settle).writeStream.format("parquet")
            .option("path", rejects)
            .option("checkpointLocation", f"{checkpoint}/rejects")
            .outputMode("append")
        )
        queries.append(start_stream(spark, reject_writer, trigger))
    return queries


def read_stream_points(spark: SparkSession, store: str) -> DataFrame:
    """The points a streamed store holds, each source report once; none when
    no report gave a point."""
    return spark.read.schema(StructType([*POINT.fields, StructField("date", DateType())])).parquet(store).select(*POINT_COLUMNS).dropDuplicates()
