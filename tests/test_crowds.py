"""Spread, forecast, posts, miscounts and the archive's repair: SQL on both
table sets, and small made-up histories with known answers."""

import datetime as dt
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from crowdsense.operators import crowds
from crowdsense.operators.alerts import audit_alerts, route_alerts
from crowdsense.operators.archive import archive_reports, repair_archive
from crowdsense.operators.components import connected_components
from crowdsense.plans import crowds as jobs
from crowdsense.plans.fleet import archived
from tests.oracle import compare_with_sql, same_rows

NOON = dt.datetime(2024, 3, 1, 12, 0, 0)
CASES = [
    (jobs.crowd_spread, jobs.CROWD_SPREAD_SQL), (jobs.drone_count_bias, jobs.DRONE_COUNT_BIAS_SQL),
    (jobs.repair_archive, jobs.REPAIR_ARCHIVE_SQL),
]


def at(seconds):
    return NOON + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, tables, job, sql):
    assert compare_with_sql(job(spark, f"{data_root}/{tables}"), f"{data_root}/{tables}", sql) > 0


def test_crowds_follow_chains_of_touching_incidents(spark):
    rng, rows = random.Random(2), []
    for cx in range(6):
        for cy in range(4):
            t = 0
            for _ in range(12):
                t += rng.choice([601, 3000, 9000])
                rows.append((cx, cy, at(t), at(t := t + rng.choice([0, 300, 8000])), 2, float(t)))
    rows += [(50, 50, at(0), at(10), 1, 8.0), (51, 51, at(610), at(610), 1, 8.0), (52, 51, at(1211), at(1211), 1, 8.0)]
    crowd = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        (x, y, start, end), (u, v, begin, stop) = rows[a][:4], rows[b][:4]
        if max(abs(x - u), abs(y - v)) <= 1 and (max(start, begin) - min((start, end), (begin, stop))[1]).total_seconds() <= 600:
            crowd = [crowd[a] if c == crowd[b] else c for c in crowd]
    want = []
    for members in ([r for r, c in zip(rows, crowd, strict=True) if c == name] for name in set(crowd)):
        start, x, y = min((r[2], r[0], r[1]) for r in members)
        want.append((x, y, start, max(r[3] for r in members), len(members), len({r[:2] for r in members}), sum(r[4] for r in members), max(r[5] for r in members)))
    incidents = spark.createDataFrame(rows, "cx long, cy long, started timestamp, ended timestamp, alerts long, peak_density double")
    assert sorted(map(tuple, crowds.crowd_spread(incidents).collect())) == sorted(want)
    assert (50, 50, at(0), at(610), 2, 2, 2, 8.0) in want and len(want) > 5


def test_crowds_and_components_are_joined_without_broadcasts(spark):
    rows = [(i, i, at(300 * i), at(300 * i + 10), 1, 8.0) for i in range(40)]
    incidents = spark.createDataFrame(rows, "cx long, cy long, started timestamp, ended timestamp, alerts long, peak_density double")
    spread = crowds.crowd_spread(incidents)
    assert [tuple(r)[:6] for r in spread.collect()] == [(0, 0, at(0), at(11710), 40, 40)]
    links = spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long")
    for found in (spread, connected_components(links)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_two_drones_over_one_cell_are_each_others_peers(spark):
    rows = [(1, 48.85, 2.3, 2.0), (1, 48.85, 2.3, 4.0), (2, 48.85, 2.3, 1.0), (3, 48.83, 2.35, 9.0), (None, 48.85, 2.3, 9.0), (2, 0.0, 0.0, 9.0)]
    got = {r.id: tuple(r)[1:] for r in crowds.drone_count_bias(spark.createDataFrame(rows, "id int, lat double, lon double, density double")).collect()}
    assert got == {1: (2, 3.0, 1.0, 3.0), 2: (1, 1.0, 3.0, pytest.approx(1 / 3))}


def test_forecast_learns_places_and_never_the_future(spark, sf01):
    """Invented: one crowded place, busy in the evening."""
    rng, rows = random.Random(3), []
    for _ in range(12000):
        lat, lon, t = rng.uniform(48.82, 48.89), rng.uniform(2.28, 2.39), rng.randrange(20 * 86400)
        danger = 0.7 if lat < 48.835 and (NOON + dt.timedelta(seconds=t)).hour > 16 else 0.05
        rows.append((at(t), lat, lon, 9.0 if rng.random() < danger else 7.0))
    schema, cut = "event_time timestamp, lat double, lon double, density double", NOON + dt.timedelta(days=14)
    reports = spark.createDataFrame(rows, schema)

    def error(reports, cut):
        forecast = crowds.crowd_forecast(reports, cut)
        assert forecast.count() == 308 * 24 and forecast.where("danger is null or danger not between 0 and 1").isEmpty()
        outcome = F.when(F.col("density") > 7, 1.0).otherwise(0.0)
        known = reports.where(crowds.in_box() & F.expr("event_time is not null and density is not null"))
        always = known.where(F.col("event_time") < F.lit(cut)).agg(F.avg(outcome)).first()[0]
        later = known.where(F.col("event_time") >= F.lit(cut)).select(*crowds.area_cell(), F.hour("event_time").alias("hour"), outcome.alias("outcome"))
        squares = [F.avg(F.pow(F.col("outcome") - p, 2)) for p in (F.col("danger"), F.lit(always))]
        return later.join(forecast, ["cx", "cy", "hour"]).agg(*squares).first()

    ours, constant = error(reports, cut)
    assert ours < 0.9 * constant  # knowing the true chances gives about 0.7
    ours, constant = error(archived(spark, sf01, "event_time", "lat", "lon", "density"), jobs.LEARN_UNTIL)
    assert ours <= 1.01 * constant
    past = reports.where(F.col("event_time") < F.lit(cut))
    assert same_rows(crowds.crowd_forecast(past, cut), crowds.crowd_forecast(reports, cut))
    assert {r.danger for r in crowds.crowd_forecast(spark.createDataFrame([], schema), cut).collect()} == {0.0}


def test_posts_stand_where_alerts_gather(spark):
    """Invented: five tight groups in the box, and positions outside."""
    rng = random.Random(4)
    centres = [(2.29, 48.83), (2.3, 48.88), (2.34, 48.85), (2.38, 48.83), (2.38, 48.88)]
    rows = [(lon + rng.gauss(0, 4e-4), lat + rng.gauss(0, 4e-4)) for lon, lat in centres for _ in range(200)] + [(0.0, 0.0), (None, 48.85)]
    got = sorted(crowds.deploy_drones(spark.createDataFrame(rows, "lon double, lat double")).collect())
    assert [(r.post, r.alerts) for r in got] == [(i, 200) for i in range(1, 6)]
    assert all(abs(r.lon - lon) < 2e-4 and abs(r.lat - lat) < 2e-4 for r, (lon, lat) in zip(got, sorted(centres), strict=True))
    few = crowds.deploy_drones(spark.createDataFrame([(2.3, 48.85)] * 3 + [(2.3, 48.84)], "lon double, lat double"))
    assert sorted(map(tuple, few.collect())) == [(1, 2.3, 48.84, 1, 0.0), (2, 2.3, 48.85, 3, 0.0)]
    assert crowds.deploy_drones(spark.createDataFrame([], "lon double, lat double")).collect() == []


def test_posts_are_near_the_best_of_many_searches(spark, sf01):
    got = jobs.drone_deployment(spark, sf01).collect()
    used = jobs.backfill_alerts(spark, sf01).where(crowds.in_box()).toPandas()
    assert sum(r.alerts for r in got) == len(used)
    places = used.groupby(["lon", "lat"]).size().reset_index(name="weight")
    here = places[["lon", "lat"]].to_numpy() * crowds.METRES_A_DEGREE
    best = min(crowds._fit_posts(here, places["weight"].to_numpy(float), 5, seed)[0] for seed in range(100, 160)) / len(used)
    assert sum(r.alerts * r.mean_distance_m for r in got) / len(used) <= 1.02 * best


def test_audit_and_routes(spark):
    """Made-up alerts: one lost, one repeated, one that no report explains."""
    schema = "id int, timestamp string, lat double, lon double, nbPeople int, surface int, speed int, battery int, temperature int"
    lost, twice, right, calm, extra = ((i, "x", None, 2.3, people, 10, 1, 1, None) for i, people in enumerate([80, 90, 100, 70, 99]))
    reports, alerts = (spark.createDataFrame(r, schema) for r in ([lost, twice, right, right, calm], [twice, twice, right, right, extra]))
    assert sorted((r.id, r.expected, r.found) for r in audit_alerts(reports, alerts).collect()) == [(0, 1, 0), (1, 1, 2), (4, 0, 1)]
    routes = spark.createDataFrame([("1", "a"), ("1", "b"), ("1", "b"), ("2", None), ("9", "z")], "sector string, destination string")
    routed = route_alerts(spark.createDataFrame([(5, "1"), (6, "2"), (7, None)], "seq long, sector string"), routes)
    assert sorted((r.seq, r.destination) for r in routed.collect()) == [(5, "a"), (5, "b")]
