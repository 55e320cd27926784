"""Streams equal batch: files arrive out of time order, one per micro-batch,
and a restart from the checkpoint neither loses nor repeats anything."""

import datetime as dt
import json
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crowdsense.operators import alerts as A
from crowdsense.operators import notify as N
from crowdsense.operators.archive import archive_lines
from crowdsense.operators.heatmap import heat_map
from crowdsense.operators.messages import decode_envelope, decode_reports
from crowdsense.operators.points import latest_state, recent_points, to_points
from crowdsense.schemas import POINT, REPORT
from crowdsense.sources.tables import parquet_stream
from crowdsense.streaming import alerts as SA
from crowdsense.streaming import archive as SR
from crowdsense.streaming import live_map as SL
from crowdsense.streaming import notify as SN
from crowdsense.streaming import points as SP
from crowdsense.streaming import state as SS
from crowdsense.streaming.common import drain
from tests.oracle import same_rows
from tests.builders import GOLDEN, SEND_TIME, report_json

ENVELOPE_ARROW = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
    ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
])


def write_messages(folder, name, rows):
    """rows: (partition, offset, body text)."""
    os.makedirs(folder, exist_ok=True)
    table = pa.table({
        "key": [b"k"] * len(rows), "value": [b.encode() for _, _, b in rows], "topic": ["reports"] * len(rows),
        "partition": [p for p, _, _ in rows], "offset": [o for _, o, _ in rows],
        "timestamp": [SEND_TIME.replace(tzinfo=dt.timezone.utc)] * len(rows), "timestampType": [0] * len(rows),
    }, schema=ENVELOPE_ARROW)
    pq.write_table(table, f"{folder}/{name}.parquet")


def extra_reports():
    """More made-up reports: a late one, a malformed one, a resent alert."""
    late = (20, 0, "31/01/24 21:00:00", 48.84, 2.31, 900, 100, 33, 15, 60)
    resent = GOLDEN[1]
    return [
        (0, 20, report_json(late)),
        (0, 21, "nope"),
        (0, 22, report_json(resent)),
    ]


@pytest.fixture()
def topic(scratch):
    """Golden reports in three files, newest first, plus copies of a message."""
    folder = f"{scratch}/topic"
    rows = [(0, g[0], report_json(g)) for g in GOLDEN]
    write_messages(folder, "a", rows[5:] + [rows[6]])  # includes a verbatim copy
    write_messages(folder, "b", rows[2:5])
    write_messages(folder, "c", rows[:2])
    return folder


def batch_messages(spark, folder):
    return spark.read.parquet(folder)


def test_alerts_stream_equals_batch_across_restart(spark, scratch, topic):
    out, ck = f"{scratch}/alerts", f"{scratch}/ck"
    opts = {"max_files_per_trigger": 1}
    drain(SA.stream_alerts(spark, topic, out, ck, source_options=opts))
    drain(SA.stream_alerts(spark, topic, out, ck, source_options=opts))  # a re-run adds nothing
    first = spark.read.parquet(out).count()
    write_messages(topic, "d", extra_reports())
    drain(SA.stream_alerts(spark, topic, out, ck, source_options=opts))
    streamed = SA.read_alert_folder(spark, out)
    expected = SA.alert_messages(batch_messages(spark, topic)).dropDuplicates(["seq"])
    assert first == 4
    assert streamed.count() == spark.read.parquet(out).count() == 6
    assert sorted(r.seq for r in streamed.collect()) == sorted(r.seq for r in expected.collect())
    bodies = {r.seq: json.loads(r.value) for r in streamed.collect()}
    assert bodies[22] == bodies[2]


def test_incremental_archive_never_duplicates(spark, scratch, topic):
    out, ck = f"{scratch}/archive", f"{scratch}/ck"
    drain(SR.archive_incrementally(spark, topic, out, ck))
    drain(SR.archive_incrementally(spark, topic, out, ck))
    assert SR.read_incremental_archive(spark, out).count() == 8
    write_messages(topic, "d", extra_reports())
    drain(SR.archive_incrementally(spark, topic, out, ck))
    lines = SR.read_incremental_archive(spark, out)
    assert lines.count() == lines.select("seq").distinct().count() == 11
    expected = archive_lines(decode_reports(batch_messages(spark, topic)))
    assert same_rows(lines, expected)


def test_points_stream_equals_batch(spark, scratch, topic):
    store, ck = f"{scratch}/points", f"{scratch}/ck"
    for q in SP.stream_points(spark, topic, store, ck, rejects=f"{scratch}/rejects",
                              source_options={"max_files_per_trigger": 1}):
        drain(q)
    streamed = SP.read_stream_points(spark, store)
    expected = to_points(decode_envelope(batch_messages(spark, topic), REPORT)).dropDuplicates(["seq"])
    assert same_rows(streamed, expected)
    assert sorted(r.seq for r in spark.read.parquet(f"{scratch}/rejects").collect()) == [7, 7]
    assert "date" in spark.read.parquet(store).columns


def _points_files(spark, folder):
    t = dt.datetime(2024, 3, 1, 12, 0, 0)
    newest = [("drone", "1", t, 2.3, 48.8, 10, 3, 5), ("drone", "2", t, 2.31, 48.81, 7, 2, 6)]
    late = [("drone", "1", t - dt.timedelta(hours=1), 2.4, 48.9, 20, 4, 9), ("drone", "2", t, 2.5, 48.5, 1, 1, 4)]
    for name, rows in (("a", newest), ("b", late)):
        spark.createDataFrame(rows, POINT).toPandas().to_parquet(
            f"{folder}/{name}.parquet", coerce_timestamps="us", allow_truncated_timestamps=True
        )
    return newest + late


def test_latest_state_ignores_late_points(spark, scratch):
    folder = f"{scratch}/points"
    os.makedirs(folder)
    rows = _points_files(spark, folder)
    stream = parquet_stream(spark, folder, max_files_per_trigger=1)
    drain(SS.stream_latest_state(spark, stream, f"{scratch}/state", f"{scratch}/ck"))
    state = SS.read_state(spark, f"{scratch}/state")
    expected = latest_state(spark.createDataFrame(rows, POINT))
    assert same_rows(state, expected)
    assert {r.id: r.lon for r in state.collect()} == {"1": 2.3, "2": 2.31}


def test_notifications_stream_equals_batch(spark, scratch, topic):
    routes = spark.createDataFrame([("1", "c1"), ("2", "c2"), ("3", "c3"), ("4", None)], "sector string, destination string")
    chats = spark.createDataFrame([("t1",), ("t2",)], "destination string")
    qs = SN.reports_to_outbox(spark, topic, routes, chats, f"{scratch}/alerts", f"{scratch}/outbox", f"{scratch}/ck")
    for q in qs:
        drain(q)
    outbox = SN.read_outbox(spark, f"{scratch}/outbox")
    alerts = A.with_sector(A.detect_alerts(A.with_density(decode_envelope(batch_messages(spark, topic), REPORT))))
    alerts = alerts.dropDuplicates(["seq"])
    cards = N.sector_cards(A.route_alerts(alerts, routes))
    texts = N.recipient_texts(A.fan_out_alerts(alerts, chats))
    expected = N.outbox_rows(cards, texts).select(*N.OUTBOX_COLUMNS)
    assert same_rows(outbox, expected)
    assert outbox.where(F.col("channel") == "card").count() == 3


def test_live_map_refresh_equals_batch(spark, scratch):
    folder = f"{scratch}/points"
    os.makedirs(folder)
    rows = _points_files(spark, folder)
    as_of = dt.datetime(2024, 3, 1, 12, 30, 0)
    SL.stream_live_map(
        spark, parquet_stream(spark, folder), f"{scratch}/store", f"{scratch}/map", f"{scratch}/ck",
        clock=lambda: as_of, every=None,
    )
    cells, board = SL.read_live_map(spark, f"{scratch}/map")
    expected = heat_map(recent_points(spark.createDataFrame(rows, POINT), as_of))
    assert same_rows(cells, expected)
    assert sorted(r.id for r in board.collect()) == ["1", "2"]


def test_replayed_version_write_is_harmless(spark, scratch):
    from crowdsense.streaming.common import committed_versions, read_latest, write_version

    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    write_version(df, f"{scratch}/t", 3)
    write_version(df, f"{scratch}/t", 3)
    assert len(committed_versions(spark, f"{scratch}/t")) == 1
    assert sorted(read_latest(spark, f"{scratch}/t").collect()) == sorted(df.collect())


def test_newest_version_is_found_without_the_others(spark, scratch, monkeypatch):
    from crowdsense.streaming import common

    table = f"{scratch}/t"
    for number in [*range(0, 5000, 250), 1_000_000_007]:
        os.makedirs(common.version_path(table, number))
    for number in (999, 4100, 4999):
        write = spark.range(number, number + 1)
        common.write_version(write, table, number)
    looked = []
    monkeypatch.setattr(common, "_names", lambda spark, folder, list_names=common._names: looked.append(folder) or list_names(spark, folder))
    assert [r.id for r in common.read_latest(spark, table).collect()] == [4999]  # the largest number was never completed
    assert len(looked) <= 10
    assert [common.version_number(v) for v in common.committed_versions(spark, table)] == [999, 4100, 4999]
    assert spark.read.schema("id long").parquet(table).collect() == []  # nobody reads superseded rows by accident


def test_live_map_refreshes_on_its_own(spark, scratch):
    """Two ticks without a new point in between, each at its own instant."""
    folder, out = f"{scratch}/points", f"{scratch}/map"
    os.makedirs(folder)
    rows, asked = _points_files(spark, folder), []

    def clock():
        asked.append(dt.datetime(2024, 3, 1, 12, 30 + len(asked), 0))
        return asked[-1]

    queries = SL.stream_live_map(spark, parquet_stream(spark, folder), f"{scratch}/store", out, f"{scratch}/ck", clock=clock, every="1 second")
    try:
        queries[0].processAllAvailable()
        loaded, end = len(asked), time.monotonic() + 60
        while len(asked) < loaded + 3 and time.monotonic() < end:
            time.sleep(0.2)
    finally:
        for query in queries:
            query.stop()
    assert len(asked) >= loaded + 3 and all(query.exception() is None for query in queries)
    cells, _ = SL.read_live_map(spark, out)
    assert same_rows(cells, heat_map(recent_points(spark.createDataFrame(rows, POINT), asked[-2])))


def test_copies_in_different_batches_are_settled_in_the_stream(spark, scratch, topic):
    # A second export of an alerting report, in a file of its own.
    write_messages(topic, "e", [(0, GOLDEN[1][0], report_json(GOLDEN[1]))])
    out, ck = f"{scratch}/alerts", f"{scratch}/ck"
    drain(SA.stream_alerts(spark, topic, out, ck, source_options={"max_files_per_trigger": 1}, settle=True))
    raw = spark.read.parquet(out)
    assert raw.count() == raw.select("seq").distinct().count() == 4
    lines, ack = f"{scratch}/archive", f"{scratch}/ack"
    drain(SR.archive_incrementally(spark, topic, lines, ack, source_options={"max_files_per_trigger": 1},
                                   settle=True))
    archived = SR.read_incremental_archive(spark, lines)
    assert archived.count() == archived.select("seq").distinct().count() == 8


def test_escalation_stream_emits_closed_windows_like_batch(spark, scratch, topic):
    from crowdsense.plans.activity import alert_windows
    from crowdsense.streaming.escalation import stream_escalations

    drain(stream_escalations(spark, topic, f"{scratch}/esc", f"{scratch}/ck", min_alerts=1, late="1 minute",
                             source_options={"max_files_per_trigger": 1}))
    streamed = spark.read.parquet(f"{scratch}/esc")
    reports = A.with_sector(A.detect_alerts(A.with_density(decode_envelope(batch_messages(spark, topic), REPORT))))
    batch = alert_windows(reports.where(F.col("event_time").isNotNull()).dropDuplicates(["seq"]))
    newest = reports.agg(F.max("event_time")).first()[0]
    closed = batch.where(F.col("window_end") <= F.lit(newest) - F.expr("INTERVAL 1 MINUTE"))
    assert streamed.count() > 0
    assert same_rows(streamed.select("sector", "window_start", "window_end", "alerts", "max_density"),
                     closed.select("sector", "window_start", "window_end", "alerts", "max_density"))


def test_copies_in_separate_runs_change_nothing(spark, scratch, topic):
    store, stats, archive = f"{scratch}/points", f"{scratch}/stats", f"{scratch}/archive"

    def run():
        for q in SP.stream_points(spark, topic, store, f"{scratch}/p", rejects=f"{scratch}/rejects", settle=True):
            drain(q)
        drain(SS.stream_drone_statistics(spark, parquet_stream(spark, topic), stats, f"{scratch}/s", settle=True))
        drain(SR.archive_incrementally(spark, topic, archive, f"{scratch}/a", settle=True))
        return (
            spark.read.parquet(store).count(), spark.read.parquet(f"{scratch}/rejects").count(),
            sorted(SS.read_stream_stats(spark, stats).collect()), SR.read_incremental_archive(spark, archive).count(),
        )

    first = run()
    write_messages(topic, "copies", [(0, g[0], report_json(g)) for g in GOLDEN])
    assert run() == first
    write_messages(topic, "d", extra_reports())
    points, rejects, _, lines = run()
    assert (points, rejects, lines) == (first[0] + 2, first[1] + 1, first[3] + 3)
    assert "nope" in {r.raw for r in spark.read.parquet(f"{scratch}/rejects").collect()}


def test_latest_state_resumes(spark, scratch):
    folder = f"{scratch}/points"
    os.makedirs(folder)
    _points_files(spark, folder)
    drain(SS.stream_latest_state(spark, parquet_stream(spark, folder), f"{scratch}/state", f"{scratch}/ck"))
    newer = [("drone", "2", dt.datetime(2024, 3, 1, 13), 2.6, 48.6, 3, 1, 1), ("drone", "1", dt.datetime(2024, 2, 1), 2.7, 48.7, 3, 1, 99)]
    spark.createDataFrame(newer, POINT).toPandas().to_parquet(
        f"{folder}/c.parquet", coerce_timestamps="us", allow_truncated_timestamps=True
    )
    drain(SS.stream_latest_state(spark, parquet_stream(spark, folder), f"{scratch}/state", f"{scratch}/ck"))
    assert {r.id: r.lon for r in SS.read_state(spark, f"{scratch}/state").collect()} == {"1": 2.3, "2": 2.6}


def test_notifications_resume_without_repeating(spark, scratch, topic):
    routes = spark.createDataFrame([(str(n), f"c{n}") for n in range(1, 5)], "sector string, destination string")
    chats = spark.createDataFrame([("t1",), ("t2",)], "destination string")

    def run():
        for q in SN.reports_to_outbox(spark, topic, routes, chats, f"{scratch}/alerts", f"{scratch}/outbox", f"{scratch}/ck", settle=True):
            drain(q)
        return spark.read.parquet(f"{scratch}/outbox/channel=text").count()

    first = run()
    assert first > 0
    assert run() == first
    write_messages(topic, "d", extra_reports())
    assert run() == first + 2 * 2  # two new alerts for two chats


def test_streams_start_on_empty_folders(spark, scratch):
    routes = spark.createDataFrame([("1", "c1")], "sector string, destination string")
    chats = spark.createDataFrame([("t1",)], "destination string")
    os.makedirs(f"{scratch}/topic")
    chain = SN.reports_to_outbox(
        spark, f"{scratch}/topic", routes, chats, f"{scratch}/alerts", f"{scratch}/outbox", f"{scratch}/ck", trigger="1 second",
    )
    try:
        write_messages(f"{scratch}/topic", "a", [(0, 1, report_json((0, 3, "01/02/24 10:00:00", 48.83, 2.3, 80, 10, 1, 1, 1)))])
        for query in chain:
            query.processAllAvailable()
    finally:
        for query in chain:
            query.stop()
    assert sorted(r.destination for r in SN.read_outbox(spark, f"{scratch}/outbox").collect()) == ["c1", "t1"]


def test_points_of_unusable_reports_are_none(spark, scratch):
    write_messages(f"{scratch}/topic", "a", [(0, 1, "not a report")])
    for query in SP.stream_points(spark, f"{scratch}/topic", f"{scratch}/store", f"{scratch}/ck"):
        drain(query)
    assert SP.read_stream_points(spark, f"{scratch}/store").collect() == []
