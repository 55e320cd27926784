"""Incidents, flights, lateness and gaps: SQL on both table sets, and small
made-up histories around the limits of each rule."""

import datetime as dt
import math
import random

import pytest

from crowdsense.operators import fleet
from crowdsense.plans import fleet as jobs
from tests.builders import messages, report_json
from tests.oracle import compare_with_sql

CASES = [
    (jobs.crowd_incidents, jobs.CROWD_INCIDENTS_SQL), (jobs.drone_flights, jobs.DRONE_FLIGHTS_SQL),
    (jobs.report_lateness, jobs.REPORT_LATENESS_SQL), (jobs.archive_gaps, jobs.ARCHIVE_GAPS_SQL),
    (jobs.coverage_gaps, jobs.COVERAGE_GAPS_SQL),
]
NOON = dt.datetime(2024, 3, 1, 12, 0, 0)


def at(seconds: int) -> dt.datetime:
    return NOON + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, tables, job, sql):
    assert compare_with_sql(job(spark, f"{data_root}/{tables}"), f"{data_root}/{tables}", sql) > 0


def test_a_pause_of_exactly_the_limit_keeps_an_incident_together(spark):
    times = [0, 600, 3540, 4140, 4741]  # the third pause is over an hour's edge
    rows = [(i % 2 or None, at(t), 48.8333, 2.3001, 8.0 + i) for i, t in enumerate(times)]
    got = fleet.crowd_incidents(spark.createDataFrame(rows, "id int, event_time timestamp, lat double, lon double, density double"))
    assert sorted(map(tuple, got.select("started", "ended", "alerts", "drones", "peak_density").collect())) == [
        (at(0), at(600), 2, 1, 9.0), (at(3540), at(4140), 2, 1, 11.0), (at(4741), at(4741), 1, 0, 12.0),
    ]


def test_a_flight_over_several_hours_adds_up(spark):
    """Against a plain loop; the drone is without a position for a whole hour."""
    rng, rows, t = random.Random(4), [], 0
    for seq in range(400):
        t += rng.choice([0, 20, 60, 299, 300, 301])
        lost = 7200 <= t < 10900
        rows.append((seq, 7, at(t), None if lost else rng.uniform(48.81, 48.89), rng.uniform(2.28, 2.39), rng.choice([None, 50, 60])))
    want, last, place = [], None, None
    for _, _, time, lat, lon, battery in rows:
        if last is None or (time - last).total_seconds() > 300:
            want.append([time, time, 0, 0.0, battery, battery])
            place = None
        last = time
        want[-1][1:3], want[-1][5] = [time, want[-1][2] + 1], battery
        if lat is not None and lat >= 48.82:
            here = math.radians(lat), math.radians(lon)
            if place:
                cosine = math.sin(place[0]) * math.sin(here[0]) + math.cos(place[0]) * math.cos(here[0]) * math.cos(place[1] - here[1])
                want[-1][3] += 6371000 * math.acos(min(1.0, cosine))
            place = here
    schema = "seq long, id int, event_time timestamp, lat double, lon double, battery int"
    got = sorted(tuple(r)[1:] for r in fleet.drone_flights(spark.createDataFrame(rows, schema).repartition(5)).collect())
    assert len(got) > 20 and [g[:3] + g[4:] for g in got] == [tuple(w[:3] + w[4:]) for w in want]
    assert [g[3] for g in got] == pytest.approx([w[3] for w in want], abs=0.1)


def test_lateness_is_carried_over_hours_and_ignores_row_order(spark):
    clock = ["01/02/24 10:00:00", "01/02/24 09:59:00", "01/02/24 12:00:00", "01/02/24 10:00:30"]
    sent = [dt.datetime(2024, 2, 1, h, 0, 0) for h in (10, 11, 12, 15)]
    rows = messages(spark, [report_json((0, 3, c, 48.8, 2.3, 1, 1, 1, 1, 1)) for c in clock]).collect()
    rows = [{**r.asDict(), "timestamp": s} for r, s in zip(rows, sent, strict=True)]
    schema = messages(spark, []).schema
    for order in (rows, [*rows[::-1], rows[1]]):
        got = fleet.report_lateness(spark.createDataFrame(order, schema))
        assert [r.late_seconds for r in sorted(got.collect())] == [0, 60, 0, 7170]


def test_lateness_decodes_each_message_once(spark):
    rows = messages(spark, [report_json((0, 3, "01/02/24 10:00:00", 48.8, 2.3, 1, 1, 1, 1, 1))])
    assert fleet.report_lateness(rows)._jdf.queryExecution().executedPlan().toString().count("from_json") <= 1


def test_gaps_within_and_between_slices_of_offsets(spark):
    offsets = [5, 6, 9, 999_999, 1_000_000, 3_500_000]
    rows = [(2 * 10**12 + o, at(o % 100)) for o in offsets] + [(2 * 10**12 + 9, at(9)), (3 * 10**12, None), (None, at(0))]
    got = fleet.archive_gaps(spark.createDataFrame(rows, "seq long, event_time timestamp")).collect()
    assert sorted(tuple(r)[:4] for r in got) == [(2, 7, 8, 2), (2, 10, 999_998, 999_989), (2, 1_000_001, 3_499_999, 2_499_999)]
    assert sum(r.missing for r in got) + len(offsets) == 3_500_000 - 5 + 1


def test_every_cell_comes_back_and_ties_take_the_earliest_gap(spark):
    schema = "event_time timestamp, lat double, lon double"
    rows = [(at(0), 0.0, 0.0), (at(4000), 48.89, 2.39), (at(8000), 48.89, 2.39), (at(12000), 0.0, 0.0), (at(3), None, 2.3)]
    got = {(r.cx, r.cy): tuple(r)[2:] for r in fleet.coverage_gaps(spark.createDataFrame(rows, schema)).collect()}
    assert len(got) == 308
    assert got.pop((477, 9777)) == (2, at(8000), at(0), at(4000))
    assert set(got.values()) == {(0, None, at(0), at(12000))}
    nothing = fleet.coverage_gaps(spark.createDataFrame([], schema)).collect()
    assert len(nothing) == 308 and {tuple(r)[2:] for r in nothing} == {(0, None, None, None)}
