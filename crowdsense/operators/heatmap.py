"""The heat map: density summed per map cell, spread to nearby cells with a
tent kernel, and put on a logarithmic colour scale.

The grid is small (one row per occupied cell), but it is built from every
point with partial aggregation, so the input can be any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdsense.config import DRONE_MEASUREMENT, HEAT_BANDS, HEAT_CELL, HEAT_RADIUS, LOOKBACK_SECONDS
from crowdsense.functions.geo import cell_index
from crowdsense.operators.points import dedupe_points


def heat_points(points: DataFrame, measurement: str = DRONE_MEASUREMENT) -> DataFrame:
    """The points a heat map counts: one measurement, repeated writes settled,
    and only those with a density."""
    settled = dedupe_points(points.where(F.col("measurement") == measurement))
    return settled.where(F.col("density").isNotNull())


def heat_grid(points: DataFrame, cell: float = HEAT_CELL) -> DataFrame:
    """Sum of density and number of points per cell (cx, cy), over every
    point given, not only each drone's latest."""
    return (
        points.select(
            cell_index("lon", cell).alias("cx"), cell_index("lat", cell).alias("cy"), "density"
        )
        .groupBy("cx", "cy")
        .agg(F.sum("density").cast("bigint").alias("heat"), F.count(F.lit(1)).alias("points"))
    )


def heat_smooth(grid: DataFrame, radius: int = HEAT_RADIUS) -> DataFrame:
    """Spread each cell's heat over the (2r+1)^2 cells around it.

    Cell (cx, cy) with heat h gives (cx+dx, cy+dy) the amount
    h * (r+1-|dx|) * (r+1-|dy|) / (r+1)^4. The integer numerators are summed
    and divided once, so the total heat is conserved.
    """
    r = radius
    offsets = F.sequence(F.lit(-r), F.lit(r))
    spread = (
        grid.select("cx", "cy", "heat", F.explode(offsets).alias("dx"))
        .select("cx", "cy", "heat", "dx", F.explode(offsets).alias("dy"))
        .select(
            (F.col("cx") + F.col("dx")).alias("cx"),
            (F.col("cy") + F.col("dy")).alias("cy"),
            (
                F.col("heat")
                * (F.lit(r + 1) - F.abs("dx"))
                * (F.lit(r + 1) - F.abs("dy"))
            ).cast("bigint").alias("share"),
        )
    )
    return spread.groupBy("cx", "cy").agg(
        (F.sum("share").cast("double") / F.lit(float((r + 1) ** 4))).alias("heat")
    )


def heat_scale(smooth: DataFrame, bands: int = HEAT_BANDS) -> DataFrame:
    """Log-scale intensity between the coolest and hottest cell, and a band.

    intensity = (ln(1+h) - ln(1+lo)) / (ln(1+hi) - ln(1+lo)), 0 when lo = hi;
    band = min(bands - 1, floor(bands * intensity)). lo and hi are scalar
    subquery over the grid, computed once, so no row moves to compute them.
    """
    bounds = smooth.select(F.struct(F.min("heat").alias("lo"), F.max("heat").alias("hi"))).scalar()
    scaled = smooth.withColumn("_b", bounds)
    lo, hi = F.col("_b.lo"), F.col("_b.hi")
    span = F.log1p(hi) - F.log1p(lo)
    intensity = F.when(hi == lo, F.lit(0.0)).otherwise((F.log1p("heat") - F.log1p(lo)) / span)
    scaled = scaled.withColumn("intensity", intensity)
    return scaled.withColumn(
        "band", F.least(F.lit(bands - 1), F.floor(F.lit(float(bands)) * F.col("intensity"))).cast("int")
    ).select("cx", "cy", "heat", "intensity", "band")


def heat_map(
    points: DataFrame, cell: float = HEAT_CELL, radius: int = HEAT_RADIUS, bands: int = HEAT_BANDS
) -> DataFrame:
    """Settled points to the scaled, smoothed grid."""
    return heat_scale(heat_smooth(heat_grid(heat_points(points), cell), radius), bands)


def sliding_heat_grids(
    points: DataFrame, lookback_seconds: int = LOOKBACK_SECONDS, cell: float = HEAT_CELL
) -> DataFrame:
    """The trailing heat grid at every whole minute.

    A point at time t belongs to every window ending at a whole minute m with
    t < m <= t + lookback. Instead of copying each point into all of its
    windows, heat is first summed per cell and first window end, then each
    cell's sums become +h at its first window and -h one lookback later. A
    running total over each cell's change points gives constant stretches,
    and only those stretches are expanded to one row per minute, which is
    exactly the output. The shuffle moves per-minute sums, not copies.
    """
    if lookback_seconds % 60:
        raise ValueError("lookback must be whole minutes")
    span = lookback_seconds // 60
    first_end = (F.floor(F.unix_seconds("time") / 60) + 1).cast("bigint")
    per_minute = (
        points.select(
            first_end.alias("m"), cell_index("lon", cell).alias("cx"),
            cell_index("lat", cell).alias("cy"), "density",
        )
        .groupBy("cx", "cy", "m")
        .agg(F.sum("density").cast("bigint").alias("h"), F.count(F.lit(1)).alias("n"))
    )
    changes = (
        per_minute.select(
            "cx", "cy",
            F.explode(
                F.array(
                    F.struct(F.col("m").alias("m"), F.col("h").alias("dh"), F.col("n").alias("dn")),
                    F.struct((F.col("m") + span).alias("m"), (-F.col("h")).alias("dh"), (-F.col("n")).alias("dn")),
                )
            ).alias("c"),
        )
        .groupBy("cx", "cy", F.col("c.m").alias("m"))
        .agg(F.sum("c.dh").alias("dh"), F.sum("c.dn").alias("dn"))
    )
    w = Window.partitionBy("cx", "cy").orderBy("m")
    running = changes.select(
        "cx", "cy", "m",
        F.sum("dh").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("heat"),
        F.sum("dn").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("points"),
        F.lead("m").over(w).alias("next_m"),
    ).where(F.col("points") > 0)
    minutes = running.select(
        F.explode(F.sequence("m", F.col("next_m") - 1)).alias("minute"), "cx", "cy", "heat", "points"
    )
    return minutes.select(
        F.timestamp_seconds(F.col("minute") * 60).alias("window_end"),
        "cx", "cy",
        F.col("heat").cast("bigint").alias("heat"),
        F.col("points").cast("bigint").alias("points"),
    )
