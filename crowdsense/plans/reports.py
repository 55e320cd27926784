"""Report-topic jobs: decoding, quarantine, clock parsing, counts, preview,
the JSON archive and publishing archived reports back as messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdsense.config import run_dir, use_utc
from crowdsense.functions.decode import message_seq
from crowdsense.operators import messages as M
from crowdsense.operators.archive import archive_lines, publish_reports as publish
from crowdsense.operators.topk import top_rows
from crowdsense.plans.sql_common import decoded_messages_sql, decoded_reports_sql, event_time_sql
from crowdsense.sources.sinks import append_archive, write_topic
from crowdsense.sources.tables import read_archive, read_messages, read_table, table_path


def decode_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report message as typed columns with seq, event time and a
    malformed flag; one row per message."""
    use_utc(spark)
    return M.decode_reports(read_messages(spark, tables_dir, "report_messages"))


DECODE_REPORTS_SQL = decoded_reports_sql()


def split_malformed(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write valid reports to ``output=reports`` and malformed messages, with
    their raw text, to ``output=quarantine`` under ``target``, decoding each
    message once; returns the quarantine."""
    use_utc(spark)
    target = target or f"{run_dir(spark, 'split_malformed')}/messages"
    rows = M.with_raw_if_malformed(read_messages(spark, tables_dir, "report_messages"))
    output = F.when(F.col("malformed"), "quarantine").otherwise("reports")
    rows = rows.withColumn("output", output)
    rows.write.mode("append").partitionBy("output").parquet(target)
    written = spark.read.schema(rows.schema).parquet(target)
    return written.where("output = 'quarantine'").select("seq", "raw")


SPLIT_MALFORMED_SQL = f"""
SELECT seq, raw FROM (
  SELECT d.seq, d.raw,
         bad OR id IS NULL OR {event_time_sql('"timestamp"')} IS NULL OR lat IS NULL OR lon IS NULL
           OR "nbPeople" IS NULL OR surface IS NULL AS malformed
  FROM ({decoded_messages_sql('report_messages', keep_raw=True)}) d
) x WHERE malformed
"""


def parse_report_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report's clock text with its UTC instant and epoch milliseconds."""
    use_utc(spark)
    return M.report_times(read_messages(spark, tables_dir, "report_messages"))


PARSE_REPORT_TIMES_SQL = f"""
SELECT seq, "timestamp", event_time, epoch_ms(event_time) AS epoch_ms
FROM ({decoded_reports_sql()}) r
WHERE "timestamp" IS NOT NULL
"""


def count_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many messages were ingested, how many are malformed and how many valid."""
    use_utc(spark)
    return M.message_counts(read_messages(spark, tables_dir, "report_messages"))


COUNT_REPORTS_SQL = f"""
SELECT count(*) AS messages,
       CAST(count(*) FILTER (WHERE malformed) AS BIGINT) AS malformed,
       CAST(count(*) FILTER (WHERE NOT malformed) AS BIGINT) AS valid
FROM ({decoded_reports_sql()}) r
"""


def preview_reports(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` messages with the smallest seq, decoded, malformed ones included.

    The n smallest distinct seqs are found from the partition and offset
    columns alone; only those messages are then decoded.
    """
    use_utc(spark)
    messages = read_table(spark, tables_dir, "report_messages").withColumn("seq", message_seq())
    last = top_rows(messages.select("seq"), ["seq"], n).agg(F.max("seq").alias("last"))
    chosen = messages.join(F.broadcast(last), F.col("seq") <= F.col("last")).drop("seq", "last")  # one row
    return M.decode_reports(chosen).orderBy("seq")


PREVIEW_REPORTS_SQL = f"""
SELECT * FROM ({decoded_reports_sql()}) r ORDER BY seq LIMIT 20
"""


def archive_reports(spark: SparkSession, tables_dir: str, archive_dir: str | None = None) -> DataFrame:
    """The plain archive run: show the first 20 decoded reports, report the
    message count, then append every message as a JSON line to the archive.

    The preview decodes only its own rows and the count reads no message body,
    so the topic is decoded once, for the write. Returns the lines this run
    appended, read back with the report schema. Running it twice archives every
    message twice; the incremental job in ``streaming.archive`` is the variant
    that does not.
    """
    use_utc(spark)
    target = archive_dir or f"{run_dir(spark, 'archive_reports')}/archive"
    messages = read_messages(spark, tables_dir, "report_messages")
    preview_reports(spark, tables_dir).show(truncate=False)
    messages.select(message_seq().alias("seq")).distinct().agg(F.count("*").alias("messages")).show()
    written = append_archive(archive_lines(M.decode_reports(messages)), target)
    return read_archive(spark, written).select(
        "seq", "id", "timestamp", "pos", "nbPeople", "surface", "speed", "battery", "temperature"
    )


ARCHIVE_REPORTS_SQL = f"""
SELECT seq, id, "timestamp",
       CASE WHEN lat IS NULL AND lon IS NULL THEN NULL ELSE struct_pack(lat := lat, lon := lon) END AS pos,
       "nbPeople", surface, speed, battery, temperature
FROM ({decoded_reports_sql()}) r
"""


def publish_reports(spark: SparkSession, tables_dir: str, sink: str | None = None) -> DataFrame:
    """Archived reports encoded as report messages under random keys and
    published to a folder of the topic's shape; returns what was written,
    read back, so the random keys are the ones published."""
    use_utc(spark)
    target = sink or f"{run_dir(spark, 'publish_reports')}/reports"
    write_topic(publish(read_archive(spark, table_path(tables_dir, "report_archive"))), target, "reports")
    written = spark.read.parquet(target)
    return written.select(
        message_seq().alias("seq"), F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )
