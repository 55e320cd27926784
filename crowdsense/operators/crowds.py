"""Where dangerous crowds spread, where to expect and watch for them, and how
far the counts behind them can be trusted."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdsense.config import DENSITY_THRESHOLD, HEAT_CELL, saved
from crowdsense.operators.components import connected_components
from crowdsense.operators.fleet import AREA_CX, AREA_CY, INCIDENT_QUIET, area_cell, in_box

POSTS = 5
METRES_A_DEGREE = (73_163.0, 111_195.0)  # of longitude and latitude, in the monitored box
MOST_PLACES = 20_000  # distinct positions that posts are fitted to; more are gathered in squares first
SQUARE = 0.0005  # degrees; the monitored box has about 31,000 of them
STARTS = 16  # of the search for posts; the best result counts


def _joined_within(links: pd.DataFrame) -> pd.DataFrame:
    """Every incident ``n`` in one hour's ``links`` with one name, ``part``,
    for all that reach each other."""
    ids, ends = np.unique(links[["a", "b"]].to_numpy().T, return_inverse=True)
    above = list(range(len(ids)))

    def top(i: int) -> int:
        while above[i] != i:
            above[i] = i = above[above[i]]
        return i

    for a, b in ends.reshape(2, -1).T.tolist():
        above[top(a)] = top(b)
    return pd.DataFrame({"n": ids, "part": ids[[top(i) for i in range(len(ids))]]})


def crowd_spread(incidents: DataFrame, quiet: int = INCIDENT_QUIET) -> DataFrame:
    """Incidents (cx, cy, started, ended, alerts, peak_density) joined into
    crowds: two touch if their cells share a side or a corner and the later
    one starts at most ``quiet`` seconds after the other's end. Any chain of
    touching incidents is one crowd, named after its earliest incident.

    Incidents meet by cell and hour. Those of one cell lie apart in time, so
    no more pairs touch than there are incidents in the cells around. For the
    same reason few start in one hour: these are joined first, in one task an
    hour, and only what is left of them is followed from hour to hour. No join
    of incidents is a broadcast, which would have to fit the driver.
    """
    hour = F.expr("unix_seconds(started) div 3600").alias("hour")
    incidents = saved(incidents.select("*", F.monotonically_increasing_id().alias("n"), hour))
    since, until = F.unix_seconds("started").alias("since"), (F.unix_seconds("ended") + quiet).alias("until")
    hours = F.explode(F.expr(f"sequence(hour, (unix_seconds(ended) + {quiet}) div 3600)")).alias("hour")
    first = incidents.select("cx", "cy", F.col("n").alias("a"), F.col("hour").alias("began"), since, until, hours)
    around = F.expr("inline(transform(sequence(0, 8), i -> struct(cx + i div 3 - 1 as cx, cy + i % 3 - 1 as cy)))")
    then = incidents.select(F.col("n").alias("b"), F.unix_seconds("started").alias("start"), "hour", around)
    links = first.join(then.hint("merge"), ["cx", "cy", "hour"]).where("since <= start and start <= until and a <> b")
    links = saved(links.select("a", "b", "began", "hour"))

    within = links.where("began = hour").groupBy("hour").applyInPandas(_joined_within, "n long, part long")
    incidents = saved(incidents.join(within.hint("merge"), "n", "left").withColumn("part", F.coalesce("part", "n")))
    a, b = (incidents.select(F.col("n").alias(end), F.col("part").alias(f"{end}_part")).hint("merge") for end in "ab")
    across = links.where("began <> hour").join(a, "a").join(b, "b").select(F.col("a_part").alias("a"), F.col("b_part").alias("b"))
    crowds = connected_components(across).withColumnRenamed("id", "part")
    return (
        incidents.join(crowds.hint("merge"), "part", "left").groupBy(F.coalesce("component", "part").alias("crowd")).agg(
            F.min(F.struct("started", "cx", "cy")).alias("first"), F.max("ended").alias("ended"), F.count("*").alias("incidents"),
            F.count_distinct("cx", "cy").alias("cells"), F.sum("alerts").alias("alerts"), F.max("peak_density").alias("peak_density"),
        )
        .select(F.col("first.cx").alias("first_cx"), F.col("first.cy").alias("first_cy"), "first.started", "ended", "incidents", "cells", "alerts", "peak_density")
    )


def drone_count_bias(reports: DataFrame, cell: float = HEAT_CELL) -> DataFrame:
    """How each drone's densities compare with those that other drones report
    from the same map cells: reports, own_density, peer_density and their
    ratio. ``reports`` has id, lat, lon and density. Reports without an id or
    a density, from outside the monitored box, or from cells where no other
    drone reported are left out."""
    place = ["cx", "cy"]
    known = reports.dropna(subset=["id", "density"]).where(in_box()).select(*area_cell(cell), "id", "density")
    own = known.groupBy(*place, "id").agg(F.sum("density").alias("total"), F.count("*").alias("n"))

    def of_others(name: str) -> Column:
        """Summed from both ends, so that a drone's own value is never in it."""
        sides = (Window.partitionBy(*place).orderBy(o).rowsBetween(Window.unboundedPreceding, -1) for o in (F.asc("id"), F.desc("id")))
        return sum(F.coalesce(F.sum(name).over(side), F.lit(0)) for side in sides)

    own = own.withColumn("peers", of_others("n")).withColumn("peer", of_others("total") / F.nullif("peers", F.lit(0))).where("peers > 0")
    found = own.groupBy("id").agg(
        F.sum("n").alias("reports"), (F.sum("total") / F.sum("n")).alias("own_density"),
        (F.sum(F.col("n") * F.col("peer")) / F.sum("n")).alias("peer_density"),
    )
    return found.withColumn("ratio", F.col("own_density") / F.nullif("peer_density", F.lit(0.0)))


def _chance(counts: DataFrame, name: str) -> DataFrame:
    """Add the chance ``name`` of each row: the share d / n of its reports,
    drawn towards what is ``expected`` the more, the fewer reports it has and
    the less rows differ beyond what chance alone explains."""
    every, spread = Window.partitionBy(), F.col("expected") * (1 - F.col("expected"))
    apart = F.sum(F.when(F.col("n") > 0, F.pow(F.col("d") - F.col("n") * F.col("expected"), 2) / F.nullif(F.col("n") * spread, F.lit(0.0)))).over(every)
    rows, reports = F.count_if(F.col("n") > 0).over(every), F.sum("n").over(every)
    alike = F.least(F.lit(0.99), F.greatest(F.lit(0.0), (apart - rows) / F.nullif(reports - rows, F.lit(0))))
    counts = counts.withColumn("alike", F.coalesce(alike, F.lit(0.0)))
    drawn = F.expr("expected + alike * (d - n * expected) / (1 - alike + n * alike)")
    return counts.withColumn(name, drawn).drop("alike", "expected")


def crowd_forecast(reports: DataFrame, cut: dt.datetime, threshold: float = DENSITY_THRESHOLD, cell: float = HEAT_CELL) -> DataFrame:
    """For every map cell of the monitored box and UTC hour of the day, the
    probability ``danger`` that a report is above ``threshold``, learned from
    reports (event_time, lat, lon, density) before ``cut``.

    A cell's and an hour's share of dangerous reports give what to expect of
    both together; the reports of that cell at that hour then move it as far
    as they are many. Without any reports to learn from, danger is 0.
    """
    known = reports.where(in_box() & F.col("density").isNotNull() & (F.col("event_time") < F.lit(cut)))
    seen = known.groupBy(*area_cell(cell), F.hour("event_time").alias("hour")).agg(F.count("*").alias("n"), F.count_if(F.col("density") > threshold).alias("d"))
    grid = reports.sparkSession.range(1).select(F.expr("explode(sequence({}L, {}L)) as cx".format(*AREA_CX)))
    grid = grid.select("cx", F.expr("explode(sequence({}L, {}L)) as cy".format(*AREA_CY))).select("*", F.expr("explode(sequence(0, 23)) as hour"))
    grid = grid.join(seen, ["cx", "cy", "hour"], "left").fillna(0, ["n", "d"])
    share = F.sum("d").over(Window.partitionBy()) / F.nullif(F.sum("n").over(Window.partitionBy()), F.lit(0))
    grid = saved(grid.withColumn("overall", F.coalesce(share, F.lit(0.0))))  # one row per cell and hour

    def by(name: str, *key: str) -> DataFrame:
        return _chance(grid.groupBy(*key).agg(F.sum("n").alias("n"), F.sum("d").alias("d"), F.first("overall").alias("expected")), name).drop("n", "d")

    both = grid.join(by("here", "cx", "cy"), ["cx", "cy"]).join(by("then", "hour"), "hour")
    yes, no = F.expr("here * then * (1 - overall)"), F.expr("(1 - here) * (1 - then) * overall")
    both = both.withColumn("expected", F.coalesce(yes / F.nullif(yes + no, F.lit(0.0)), "overall"))
    return _chance(both, "danger").select("cx", "cy", "hour", F.least(F.lit(1.0), F.greatest(F.lit(0.0), "danger")).alias("danger"))


def _fit_posts(at: np.ndarray, weight: np.ndarray, posts: int, seed: int, rounds: int = 80) -> tuple[float, np.ndarray]:
    """Posts with a small mean distance to the places ``at``, and that sum."""
    draw = np.random.default_rng(seed)

    def distances() -> np.ndarray:
        return np.sqrt(((at[:, None] - chosen) ** 2).sum(2))

    chosen = at[[draw.choice(len(at), p=weight / weight.sum())]]
    while len(chosen) < min(posts, len(at)):
        far = weight * distances().min(1)
        chosen = np.r_[chosen, at[[draw.choice(len(at), p=far / far.sum())]]]
    best = np.inf, chosen
    for _ in range(rounds):
        apart = distances()
        nearest, least = apart.argmin(1), apart.min(1)
        best = min(best, (float(weight @ least), chosen), key=lambda x: x[0])
        pull = weight / np.maximum(least, 1e-3)  # each step moves a post towards its places' point of least total distance
        total = np.bincount(nearest, pull, len(chosen))
        moved = np.stack([np.bincount(nearest, pull * x, len(chosen)) for x in at.T], 1) / np.maximum(total, 1e-300)[:, None]
        chosen = np.where(total[:, None] > 0, moved, chosen)
    return best


def deploy_drones(alerts: DataFrame, posts: int = POSTS) -> DataFrame:
    """Standing posts as near as possible, on average, to where alerts (lat,
    lon) in the monitored box arose: post (numbered by lon, then lat), lon,
    lat, alerts (for which it is the nearest) and mean_distance_m.

    Posts are fitted from several starts, one task each, to the distinct
    positions, or to the mean positions of small squares if there are many.
    Distances are then taken over all alerts. Fewer distinct positions than
    posts get a post each; without alerts there are none.
    """
    used = saved(alerts.where(in_box()).select("lon", "lat"))
    places = used.groupBy("lon", "lat").agg(F.count("*").alias("weight"))
    if places.count() > MOST_PLACES:
        square = [F.floor(F.col(c) / SQUARE).alias(f"of_{c}") for c in ("lon", "lat")]
        places = used.groupBy(*square).agg(F.avg("lon").alias("lon"), F.avg("lat").alias("lat"), F.count("*").alias("weight")).drop("of_lon", "of_lat")
    scale = np.array(METRES_A_DEGREE)

    def fit(start: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["lon", "lat"])
        at = rows[["lon", "lat"]].to_numpy()
        total, chosen = _fit_posts((at - at[0]) * scale, rows["weight"].to_numpy(float), posts, int(start[0]))
        chosen = chosen / scale + at[0]
        if len(at) <= posts:
            chosen = at
        return pd.DataFrame({"total": total, "start": start[0], "lon": chosen[:, 0], "lat": chosen[:, 1]})

    tried = places.withColumn("start", F.explode(F.sequence(F.lit(1), F.lit(STARTS)))).groupBy("start").applyInPandas(fit, "total double, start int, lon double, lat double")
    ranked = saved(tried.withColumn("nth", F.dense_rank().over(Window.orderBy("total", "start"))).where("nth = 1"))
    chosen = ranked.withColumn("post", F.row_number().over(Window.orderBy("lon", "lat"))).select("post", "lon", "lat")
    listed = [tuple(r) for r in chosen.collect()]  # as many as there are posts
    away = [F.struct(F.hypot((F.col("lon") - lon) * scale[0].item(), (F.col("lat") - lat) * scale[1].item()).alias("metres"), F.lit(post).alias("post")) for post, lon, lat in listed]
    if not away:
        return chosen.select("*", F.lit(0).cast("bigint").alias("alerts"), F.lit(None).cast("double").alias("mean_distance_m"))
    nearest = used.select(F.array_min(F.array(*away)).alias("near")).groupBy("near.post").agg(F.count("*").alias("alerts"), F.avg("near.metres").alias("mean_distance_m"))
    return chosen.join(nearest, "post", "left").fillna(0, ["alerts"]).select("post", "lon", "lat", "alerts", "mean_distance_m")
