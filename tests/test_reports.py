"""Report-topic jobs against SQL, publishing round trips, the archive run,
single statistics and activity summaries."""

import json

from pyspark.sql import functions as F
from crowdsense.operators.archive import archive_reports, publish_reports
from crowdsense.operators.messages import decode_reports
from crowdsense.plans import activity, reports as R
from crowdsense.schemas import ENVELOPE
from crowdsense.sources.tables import read_archive, table_path
from tests.oracle import compare_with_sql, same_rows


def test_jobs_match_sql(spark, sf01):
    for job, sql, ordered in [
        (R.decode_reports, R.DECODE_REPORTS_SQL, False),
        (R.split_malformed, R.SPLIT_MALFORMED_SQL, False),
        (R.parse_report_times, R.PARSE_REPORT_TIMES_SQL, False),
        (R.count_reports, R.COUNT_REPORTS_SQL, False),
        (R.preview_reports, R.PREVIEW_REPORTS_SQL, True),
        (activity.sector_alert_summary, activity.SECTOR_ALERT_SUMMARY_SQL, False),
        (activity.drone_daily_activity, activity.DRONE_DAILY_ACTIVITY_SQL, False),
        (activity.sector_alert_escalation, activity.SECTOR_ALERT_ESCALATION_SQL, False),
    ]:
        assert compare_with_sql(job(spark, sf01), sf01, sql, ordered=ordered) > 0


def test_archive_run_reads_back_what_it_appended(spark, sf001, scratch):
    first = R.archive_reports(spark, sf001, f"{scratch}/archive")
    second = R.archive_reports(spark, sf001, f"{scratch}/archive")
    assert first.count() == second.count() == R.decode_reports(spark, sf001).count()
    whole = read_archive(spark, f"{scratch}/archive")
    assert whole.count() == 2 * first.count()
    assert compare_with_sql(first, sf001, R.ARCHIVE_REPORTS_SQL) > 0


def test_publish_round_trip(spark, sf001):
    archive = read_archive(spark, table_path(sf001, "report_archive"))
    published = publish_reports(archive)
    keys = [r.key for r in published.select("key").collect()]
    assert len(keys) == len(set(keys))
    # Decoding the published messages gives back the archive's reports.
    as_messages = published.select(
        F.lit(0).alias("partition"), F.col("seq").alias("offset"), F.col("value").cast("binary").alias("value")
    )
    decoded = decode_reports(as_messages).select(
        "seq", "id", "event_time", "lat", "lon", "nbPeople", "surface", "battery"
    )
    source = archive_reports(archive).where(F.col("id").isNotNull() & F.col("event_time").isNotNull()).select(
        "seq", "id", "event_time", "lat", "lon", "nbPeople", "surface", "battery"
    )
    assert same_rows(decoded, source)
    body = json.loads(published.first().value)
    assert set(body) <= {"id", "timestamp", "pos", "nbPeople", "surface", "speed", "battery", "temperature"}


def test_command_line_finds_jobs():
    from crowdsense.__main__ import find_job

    assert find_job("dangerous_crowds").__name__ == "dangerous_crowds"
    assert find_job("stream_live_map").__module__ == "crowdsense.plans.streams"


def test_split_writes_both_outputs(spark, sf001, scratch):
    bad = R.split_malformed(spark, sf001, f"{scratch}/split")
    good = spark.read.parquet(f"{scratch}/split/output=reports")
    assert good.count() + bad.count() == R.count_reports(spark, sf001).first().messages
    assert good.where("malformed").isEmpty() and good.join(bad, "seq").isEmpty()


def test_published_folder_reads_like_a_topic(spark, sf001, scratch):
    published = R.publish_reports(spark, sf001, f"{scratch}/topic")
    topic = spark.read.parquet(f"{scratch}/topic")
    assert [(f.name, f.dataType) for f in topic.schema] == [(f.name, f.dataType) for f in ENVELOPE]
    decoded = decode_reports(topic)
    assert decoded.count() == published.count() > 0
    assert decoded.join(published, "seq", "left_anti").isEmpty()
