"""Points: building, settling repeated writes, latest state, range reads,
long and wide shapes, labels and the store merge."""

import datetime as dt

from pyspark.sql import functions as F

from crowdsense.operators import points as P
from crowdsense.operators.archive import archive_reports
from crowdsense.plans import timeseries as T
from crowdsense.schemas import POINT
from crowdsense.sources.sinks import write_points
from crowdsense.sources.store import compact_points, read_points_store, upsert_points
from tests.builders import golden_archive
from tests.oracle import compare_with_sql, same_rows


def golden_points(spark):
    return P.to_points(archive_reports(golden_archive(spark)))


def test_to_points_rejects_zero_surface(spark):
    pts = {r.seq: r for r in golden_points(spark).collect()}
    assert sorted(pts) == [1, 2, 3, 4, 5, 6, 8]
    assert pts[2].density == 7 and pts[8].density == 0 and pts[2].id == "0"


def test_dedupe_keeps_the_highest_seq(spark):
    settled = P.dedupe_points(golden_points(spark))
    assert sorted(r.seq for r in settled.collect()) == [1, 2, 3, 5, 6, 8]


def test_recent_window_and_latest_state(spark):
    as_of = dt.datetime(2024, 2, 1, 0, 0, 2)
    recent = P.recent_points(golden_points(spark), as_of)
    assert sorted(r.seq for r in P.dedupe_points(recent).collect()) == [1, 2, 5, 6]
    latest = P.latest_state(P.dedupe_points(recent)).collect()
    assert sorted((r.id, r.time.second) for r in latest) == [("0", 0), ("1", 0), ("2", 2)]
    assert {r.id: r.lat for r in latest} == {"0": 48.83, "1": 48.855, "2": 48.82}


def test_late_point_never_wins_and_nulls_stay(spark):
    t = dt.datetime(2024, 3, 1, 12, 0, 0)
    rows = [
        ("drone", "1", t, 2.3, 48.8, 10, 3, 5),
        ("drone", "1", t - dt.timedelta(hours=1), 2.4, 48.9, 20, 4, 9),  # arrives later, older time
        ("drone", "2", t, 2.3, 48.8, None, None, 7),
        ("drone", "2", t, 2.5, 48.7, 30, 5, 6),  # same second, lower seq: loses
        ("calibration", "2", t + dt.timedelta(hours=1), 0.0, 0.0, 1, 1, 99),
    ]
    df = spark.createDataFrame(rows, POINT)
    state = {r.id: r for r in P.latest_state(df).collect()}
    assert state["1"].lon == 2.3 and state["1"].nbPeople == 10
    assert state["2"].nbPeople is None and state["2"].density is None and state["2"].lon == 2.3
    settled = {(r.measurement, r.id): r for r in P.dedupe_points(df).collect() if r.time == t}
    assert settled[("drone", "2")].seq == 7 and settled[("drone", "2")].nbPeople is None


def test_long_and_wide_round_trip(spark):
    settled = P.dedupe_points(golden_points(spark))
    long = P.points_to_long(settled, ["measurement", "id", "time"], keep_nulls=False)
    extra = spark.createDataFrame(
        [("drone", "0", dt.datetime(2024, 2, 1), "battery", 50.0)],
        "measurement string, id string, time timestamp, _field string, _value double",
    )
    wide = P.points_to_wide(long.unionByName(extra))
    expected = settled.drop("seq")
    assert same_rows(wide, expected)
    assert P.points_to_long(settled, ["measurement", "id", "time", "seq"]).count() == 4 * settled.count()


def test_status_labels(spark):
    t = dt.datetime(2024, 3, 29, 0, 30, 5)
    state = spark.createDataFrame(
        [("7", t, 48.25, 2.35, 100, 7), ("8", t, -0.05, -120.5, 5, None), ("9", t, 0.0, 0.0, 1, 0),
         ("10", t, 0.15, 2.25, 1, 0)],
        "id string, time timestamp, lat double, lon double, nbPeople bigint, density bigint",
    )
    rows = {r.id: r for r in P.status_board(state).collect()}
    assert (rows["7"].label, rows["7"].date, rows["7"].clock) == ("8", "2024-03-29", "00:30:05")
    assert rows["7"].lat_label == "48.3°N"  # an exact tie rounds up
    assert rows["7"].lon_label == "2.4°E"  # 2.35 lies below the half in binary
    assert rows["8"].lat_label == "0.1°S" and rows["8"].lon_label == "121°W"
    assert rows["8"].density_label is None and rows["7"].density_label == "7.00"
    assert rows["9"].lat_label == "0.0°S" and rows["9"].lon_label == "0.0°W"
    # 0.15 lies below the half in binary; 2.25 is an exact tie.
    assert rows["10"].lat_label == "0.1°N" and rows["10"].lon_label == "2.3°E"


def test_store_merge_is_idempotent(spark, scratch):
    t = dt.datetime(2024, 3, 1, 12, 0, 0)
    old = spark.createDataFrame(
        [("drone", "1", t, 2.3, 48.8, 10, 3, 5), ("drone", "1", t, 2.3, 48.8, 11, 3, 6),
         ("drone", "2", t - dt.timedelta(days=3), 2.3, 48.8, 1, 1, 1)],
        POINT,
    )
    new = spark.createDataFrame([("drone", "1", t, 2.9, 48.9, 12, 4, 8), ("drone", "3", t, 2.9, 48.9, 1, 1, 9)], POINT)
    store = f"{scratch}/store"
    write_points(old, store)
    upsert_points(spark, store, new)
    first = sorted(P.dedupe_points(read_points_store(spark, store).drop("date")).collect())
    upsert_points(spark, store, new)
    second = sorted(P.dedupe_points(read_points_store(spark, store).drop("date")).collect())
    rows = {r.id: r for r in first}
    assert rows["1"].seq == 8 and rows["2"].seq == 1 and rows["3"].seq == 9
    assert first == second
    # The store only grows: the second merge appended nothing.
    assert read_points_store(spark, store).where(F.col("date") == "2024-03-01").count() == 4
    compact_points(spark, store, f"{scratch}/compact")
    assert sorted(read_points_store(spark, f"{scratch}/compact").drop("date").collect()) == first


def test_range_read_prunes_dates(spark, scratch):
    store = f"{scratch}/store"
    t = dt.datetime(2024, 3, 1, 0, 30, 0)
    write_points(spark.createDataFrame([("drone", "1", t, 2.3, 48.8, 10, 3, 5)], POINT), store)
    recent = P.recent_points(read_points_store(spark, store), dt.datetime(2024, 3, 1, 1, 0, 0))
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    assert recent.count() == 1


def test_jobs_match_sql(spark, sf01):
    for job, sql in [
        (T.backfill_points, T.BACKFILL_POINTS_SQL),
        (T.dedupe_points, T.DEDUPE_POINTS_SQL),
        (T.latest_state, T.LATEST_STATE_SQL),
        (T.recent_points_long, T.RECENT_POINTS_LONG_SQL),
        (T.points_to_long, T.POINTS_TO_LONG_SQL),
        (T.upsert_points_store, T.UPSERT_POINTS_STORE_SQL),
    ]:
        assert compare_with_sql(job(spark, sf01), sf01, sql) > 0


def test_trailing_window_ignores_the_drivers_time_zone(spark, monkeypatch):
    import datetime as dt
    import time

    from crowdsense.operators.points import recent_points

    points = spark.sql("select timestamp'2024-03-28 23:30:00Z' as time union all select timestamp'2024-03-29 01:30:00Z'")
    monkeypatch.setenv("TZ", "Europe/Paris")
    time.tzset()
    try:
        for as_of in (dt.datetime(2024, 3, 29, 1), dt.datetime(2024, 3, 29, 1, tzinfo=dt.timezone.utc)):
            assert recent_points(points, as_of).count() == 1
    finally:
        monkeypatch.undo()
        time.tzset()


def test_backfill_appends_to_the_store_by_date(spark, sf001, scratch):
    first = T.backfill_points(spark, sf001, f"{scratch}/store").count()
    assert first > 0
    assert spark.read.parquet(f"{scratch}/store").where("date <> to_date(time)").isEmpty()
    assert T.backfill_points(spark, sf001, f"{scratch}/store").count() == 2 * first


def test_merge_keeps_points_of_other_drones_with_the_same_seq(spark, scratch):
    t, store = dt.datetime(2024, 3, 1, 12), f"{scratch}/store"
    write_points(spark.createDataFrame([("drone", "1", t, 2.3, 48.8, 10, 3, 5)], POINT), store)
    upsert_points(spark, store, spark.createDataFrame([("drone", "2", t, 2.3, 48.8, 10, 3, 5)], POINT))
    assert read_points_store(spark, store).count() == 2
