"""Batch and stream readers.

A topic is either a Kafka topic (``format="kafka"`` with its options) or a
folder of Parquet files holding Kafka's row layout, which is how topics are
exported and replayed. Either way the result has the envelope columns key,
value, topic, partition, offset, timestamp and timestampType.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crowdsense.schemas import ARCHIVE, ENVELOPE


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_messages(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of exported topic messages."""
    return read_table(spark, tables_dir, name)


def read_topic(spark: SparkSession, source: str, **kafka_options: str) -> DataFrame:
    """Bounded scan of every retained message of a topic.

    ``source`` is a Parquet path of exported messages, or ``"kafka"`` with
    options such as ``subscribe`` and ``kafka.bootstrap.servers``.
    """
    if source == "kafka":
        return spark.read.format("kafka").options(**kafka_options).load()
    return spark.read.parquet(source)


def read_topic_stream(
    spark: SparkSession,
    source: str,
    start: str = "earliest",
    max_files_per_trigger: int | None = None,
    **kafka_options: str,
) -> DataFrame:
    """Unbounded scan of a topic.

    For Kafka, ``start`` becomes ``startingOffsets``. For a folder of exported
    messages every file is new data once; a single file path is watched
    through its folder with a name filter.
    """
    if source == "kafka":
        return (
            spark.readStream.format("kafka")
            .option("startingOffsets", start)
            .options(**kafka_options)
            .load()
        )
    return parquet_stream(spark, source, max_files_per_trigger, ENVELOPE)


def parquet_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, schema: StructType | str | None = None
) -> DataFrame:
    """Stream the Parquet files of a folder, or one Parquet file, as they
    appear. With a ``schema`` the folder may still be empty."""
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and _is_file(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The report archive: JSON Lines read with the one declared schema, or a
    Parquet copy of it. Both give seq and the eight report columns."""
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    return spark.read.schema(ARCHIVE).json(path)
